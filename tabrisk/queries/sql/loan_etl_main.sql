WITH distinct_loans AS (
    SELECT DISTINCT
        id, purpose, installment, log_annual_inc, fields[5], dti, fico, revol_util, not_fully_paid
    FROM typed_loans
    WHERE source = 'csv'
)
SELECT
    trim(lower(purpose), ' ') AS purpose,
    sign(sum(not_fully_paid)) * ((20000 * abs(sum(not_fully_paid)) + count(*)) // (2 * count(*))) / 1e4
        AS default_rate,
    sum(not_fully_paid)::BIGINT AS num_defaults,
    count(*) AS num_loans
FROM distinct_loans
WHERE trim(lower(purpose), ' ') NOT IN ('', 'null')
GROUP BY 1
