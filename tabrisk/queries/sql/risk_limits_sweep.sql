SELECT *
FROM (VALUES (15), (20), (25)) AS d(dti_limit),
    (VALUES (660), (700), (740)) AS f(fico_limit),
    (VALUES (70), (80), (90)) AS u(util_limit),
    LATERAL (
        SELECT
            count(*) AS num_loans,
            count(*) FILTER (flagged) AS flagged_loans,
            count(*) FILTER (flagged AND not_fully_paid = 1) AS flagged_defaults
        FROM (
            SELECT not_fully_paid, dti > dti_limit OR fico < fico_limit OR revol_util > util_limit AS flagged
            FROM cleaned_loans
        )
    )
