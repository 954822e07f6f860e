SELECT
    broker_id,
    sign(sum(not_fully_paid)) * ((20000 * abs(sum(not_fully_paid)) + count(*)) // (2 * count(*))) / 1e4
        AS default_rate,
    sum(not_fully_paid)::BIGINT AS num_defaults,
    count(*) AS num_loans,
    median(int_rate) FILTER (isfinite(int_rate)) AS median_int_rate
FROM cleaned_loans
WHERE broker_id IS NOT NULL
GROUP BY broker_id
