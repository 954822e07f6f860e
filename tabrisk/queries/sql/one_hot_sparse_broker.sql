SELECT
    row_id,
    broker_id,
    count(DISTINCT broker_id) OVER () AS vector_size,
    if(broker_id IS NULL, NULL, dense_rank() OVER (ORDER BY broker_id NULLS LAST) - 1) AS hot_index
FROM staged_loans
