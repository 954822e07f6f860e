SELECT
    coalesce(strftime(issued_on, '%Y-%m'), 'unknown') AS issue_month,
    purpose,
    sign(sum(not_fully_paid)) * ((20000 * abs(sum(not_fully_paid)) + count(*)) // (2 * count(*))) / 1e4
        AS default_rate,
    sum(not_fully_paid)::BIGINT AS num_defaults,
    count(*) AS num_loans
FROM cleaned_loans
GROUP BY ALL
