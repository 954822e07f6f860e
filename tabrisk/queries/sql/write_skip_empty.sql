SELECT
    run_no,
    purpose,
    coalesce(size, 0) AS result_rows,
    size IS NOT NULL AS written,
    coalesce(last_value(size IGNORE NULLS) OVER (ORDER BY run_no), 0) AS stored_rows
FROM (VALUES (1, 'educational'), (2, 'small_business'), (3, 'aircraft')) AS exports(run_no, purpose)
LEFT JOIN (SELECT purpose, count(*) AS size FROM cleaned_loans GROUP BY purpose) USING (purpose)
