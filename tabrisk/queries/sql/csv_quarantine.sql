SELECT file_name, line_no, line_text, 'field_count' AS reason, NULL AS bad_field
FROM csv_records
WHERE len(fields) <> 9
UNION ALL
SELECT file_name, line_no, line_text, 'bad_number', arg_min(column_name, column_no)
FROM text_fields
WHERE source = 'csv' AND len(fields) = 9 AND column_no > 2 AND text IS NOT NULL AND number IS NULL
GROUP BY file_name, line_no, line_text
