SELECT
    purpose,
    CASE WHEN int_rate < 0.1 THEN 'low' WHEN int_rate < 0.15 THEN 'medium' ELSE 'high' END
        AS int_rate_category,
    if(dti > 20 OR fico < 700 OR revol_util > 80, 1, 0) AS high_risk_borrower,
    sign(sum(not_fully_paid)) * ((20000 * abs(sum(not_fully_paid)) + count(*)) // (2 * count(*))) / 1e4
        AS default_rate,
    sum(not_fully_paid)::BIGINT AS num_defaults,
    count(*) AS num_loans
FROM cleaned_loans
GROUP BY ALL
