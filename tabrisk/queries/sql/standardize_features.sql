WITH finite AS (
    SELECT row_id, if(isfinite(COLUMNS(* EXCLUDE row_id)), COLUMNS(* EXCLUDE row_id)::DOUBLE, NULL)
    FROM (SELECT row_id, installment, log_annual_inc, int_rate, dti, fico, revol_util FROM staged_loans)
)
SELECT
    row_id,
    CASE
        WHEN min(COLUMNS(* EXCLUDE row_id)) OVER () < max(COLUMNS(* EXCLUDE row_id)) OVER ()
            THEN (COLUMNS(* EXCLUDE row_id) - avg(COLUMNS(* EXCLUDE row_id)) OVER ())
                / stddev_samp(COLUMNS(* EXCLUDE row_id)) OVER ()
        WHEN COLUMNS(* EXCLUDE row_id) IS NOT NULL THEN 0
    END
FROM finite
