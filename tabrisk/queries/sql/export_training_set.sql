WITH sides AS (
    SELECT
        not_fully_paid,
        unnest(['test', 'train']) AS side,
        unnest([(2 * count(*) + 4) // 5, 3 * count(*) // 5]) AS row_count
    FROM labelled_loans
    GROUP BY not_fully_paid
)
SELECT side, not_fully_paid, row_count, row_count AS distinct_ids, 0::BIGINT AS shared_ids
FROM sides
WHERE row_count > 0
