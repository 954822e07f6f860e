WITH outcomes AS (
    SELECT
        column_name,
        CASE
            WHEN coalesce(trim(text, ' '), '') = '' THEN 'blank'
            WHEN number IS NOT NULL THEN 'plain'
            WHEN column_name = 'int_rate' AND mixed_rate IS NOT NULL THEN 'percent'
            ELSE 'failed'
        END AS outcome
    FROM text_fields
    WHERE source = 'intake'
)
SELECT
    column_name,
    count(*) FILTER (outcome = 'blank') AS blank_rows,
    count(*) FILTER (outcome = 'plain') AS plain_rows,
    count(*) FILTER (outcome = 'percent') AS percent_rows,
    count(*) FILTER (outcome = 'failed') AS failed_rows
FROM loan_columns
LEFT JOIN outcomes USING (column_name)
WHERE column_name NOT IN ('id', 'purpose')
GROUP BY column_name
