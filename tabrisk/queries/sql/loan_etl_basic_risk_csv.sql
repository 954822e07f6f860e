WITH distinct_loans AS (
    SELECT DISTINCT id, purpose, installment, log_annual_inc, int_rate, dti, fico, revol_util, not_fully_paid
    FROM typed_loans
    WHERE source = 'csv'
)
SELECT
    *,
    log_annual_inc / nullif(installment, 0) AS income_to_installment_ratio,
    CASE WHEN int_rate < 0.1 THEN 'low' WHEN int_rate < 0.15 THEN 'medium' ELSE 'high' END
        AS int_rate_category,
    if(dti > 20 OR fico < 700 OR revol_util > 80, 1, 0) AS high_risk_borrower
FROM distinct_loans
WHERE purpose IN ('educational', 'small_business')
