WITH arrivals AS (
    SELECT *, coalesce(updated_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00', false) AS delivered
    FROM cleaned_loans
)
SELECT
    coalesce(year(issued_on), 0)::INT AS issue_year,
    coalesce(month(issued_on), 0)::INT AS issue_month,
    count(*) FILTER (NOT delivered) AS rows_before,
    count(*) AS rows_after,
    bool_or(delivered) AS touched
FROM arrivals
GROUP BY ALL
