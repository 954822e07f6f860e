SELECT
    column_no,
    column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(ints[column_no]) THEN 'int'
        WHEN count(TRY_CAST(regexp_extract(text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)) THEN 'bigint'
        WHEN count(doubles[column_no]) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS non_null
FROM loan_columns
LEFT JOIN (SELECT * FROM text_fields WHERE source = 'csv') USING (column_no, column_name)
GROUP BY column_no, column_name
