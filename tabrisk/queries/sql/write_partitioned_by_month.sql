SELECT
    coalesce(year(issued_on), 0)::INT AS issue_year,
    coalesce(month(issued_on), 0)::INT AS issue_month,
    count(*) AS row_count,
    min(issued_on) AS first_day,
    max(issued_on) AS last_day
FROM cleaned_loans
GROUP BY ALL
