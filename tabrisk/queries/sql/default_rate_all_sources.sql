WITH distinct_loans AS (
    SELECT id, purpose, installment, log_annual_inc, int_rate, dti, fico, revol_util, not_fully_paid
    FROM loans
    UNION
    SELECT
        id, purpose, installment, log_annual_inc, if(source = 'intake', mixed_rate, int_rate),
        dti, fico, revol_util, not_fully_paid
    FROM typed_loans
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
