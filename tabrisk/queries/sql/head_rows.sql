SELECT * FROM appraisals ORDER BY row_id LIMIT 5
