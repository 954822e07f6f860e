WITH shares AS (
    SELECT
        file_name,
        count(*) AS records,
        count(*) FILTER (coalesce(trim(lower(purpose), ' '), '') IN ('', 'null')) / records
            AS no_purpose_share,
        count(*) FILTER (not_fully_paid IS NULL) / records AS no_label_share
    FROM typed_loans
    WHERE source = 'csv'
    GROUP BY file_name
)
SELECT
    file_name,
    coalesce(records, 0) AS record_count,
    no_purpose_share,
    no_label_share,
    coalesce(no_purpose_share <= 0.2e0 AND no_label_share <= 0.2e0, false) AS passed
FROM (SELECT DISTINCT file_name FROM loan_csv_lines)
LEFT JOIN shares USING (file_name)
