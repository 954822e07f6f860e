WITH texts AS (
    UNPIVOT (SELECT COLUMNS('purpose|not_fully_paid|broker_id')::VARCHAR FROM loans)
    ON COLUMNS(*) INTO NAME column_name VALUE value_text
)
SELECT
    column_name,
    value_text,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text) AS value_rank
FROM texts
GROUP BY column_name, value_text
