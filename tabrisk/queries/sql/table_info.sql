SELECT column_name, column_no, data_type, non_null, null_share
FROM (
    VALUES
        (1, 'id', 'string'), (2, 'purpose', 'string'), (3, 'installment', 'double'),
        (4, 'log_annual_inc', 'double'), (5, 'int_rate', 'double'), (6, 'dti', 'double'), (7, 'fico', 'int'),
        (8, 'revol_util', 'double'), (9, 'not_fully_paid', 'int'), (10, 'broker_id', 'bigint'),
        (11, 'issued_on', 'date'), (12, 'updated_at', 'timestamp'), (13, 'note', 'string')
) AS feed_columns(column_no, column_name, data_type)
JOIN null_shares USING (column_name)
