WITH brokers AS (
    SELECT broker_id, count(*) AS size, sum(not_fully_paid) AS defaults FROM labelled_loans GROUP BY broker_id
)
SELECT
    application_id,
    broker_id,
    coalesce(size, 0) AS train_rows,
    (coalesce(defaults, 0) + 20 * (SELECT avg(not_fully_paid) FROM labelled_loans)) / (train_rows + 20)
        AS encoded
FROM (SELECT DISTINCT application_id, broker_id FROM applications)
LEFT JOIN brokers USING (broker_id)
