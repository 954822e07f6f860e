SELECT 'row_count' AS check_name, count(*)::DOUBLE AS observed, 1e3 AS threshold, count(*) >= 1000 AS passed
FROM loans
UNION ALL
SELECT 'null_share_' || column_name, null_share, 0.02e0, coalesce(null_share <= 0.02e0, false)
FROM loan_columns
JOIN null_shares USING (column_name)
