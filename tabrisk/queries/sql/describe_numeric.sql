WITH numbers AS (
    UNPIVOT (
        SELECT COLUMNS('installment|log_annual_inc|int_rate|dti|fico|revol_util|not_fully_paid')::DOUBLE
        FROM loans
    ) ON COLUMNS(*) INTO NAME column_name VALUE number
)
SELECT
    column_name,
    count(number) AS value_count,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS minimum,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS maximum
FROM loan_columns
LEFT JOIN (SELECT * FROM numbers WHERE isfinite(number)) USING (column_name)
WHERE column_name NOT IN ('id', 'purpose')
GROUP BY column_name
