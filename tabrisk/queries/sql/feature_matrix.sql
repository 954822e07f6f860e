SELECT
    row_id,
    not_fully_paid AS label,
    [
        if(isfinite(measure), measure, 0)
        FOR measure IN [installment, log_annual_inc, int_rate, dti, fico, revol_util]
    ] || [if(category = purpose, 1e0, 0e0) FOR category IN purposes] AS features
FROM staged_with_purposes
WHERE not_fully_paid IN (0, 1)
