-- Named tables that the other files in this folder build on.
-- Throughout, rates are rounded half up in whole numbers, because round() on a double misses exact halves.
WITH cleaned_loans AS (
    SELECT * REPLACE (trim(lower(purpose), ' ') AS purpose)
    FROM (SELECT DISTINCT * FROM loans)
    WHERE trim(lower(purpose), ' ') NOT IN ('', 'null')
),

rates_by_purpose AS (
    SELECT
        purpose,
        sign(sum(not_fully_paid)) * ((20000 * abs(sum(not_fully_paid)) + count(*)) // (2 * count(*))) / 1e4
            AS default_rate,
        sum(not_fully_paid)::BIGINT AS num_defaults,
        count(*) AS num_loans
    FROM cleaned_loans
    GROUP BY purpose
),

latest_loans AS (
    SELECT *
    FROM loans
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC, purpose DESC, installment DESC, log_annual_inc DESC, int_rate DESC,
            dti DESC, fico DESC, revol_util DESC, not_fully_paid DESC, broker_id DESC, issued_on DESC, note DESC
    ) = 1
),

-- The archived CSV records, each with the list of its fields.
csv_records AS (
    SELECT
        *,
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"[^"]*")+|[^,]*)', 1)
        ] AS fields
    FROM loan_csv_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),

-- Loans that came as text, with each field also read as a double and as an int.
text_loans AS (
    SELECT
        *,
        '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$' AS double_pattern,
        [TRY_CAST(regexp_extract(field, double_pattern, 1) AS DOUBLE) FOR field IN fields] AS doubles,
        [TRY_CAST(regexp_extract(field, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) FOR field IN fields] AS ints,
        TRY_CAST(regexp_extract(replace(fields[5], '%', ''), double_pattern, 1) AS DOUBLE)
            / if(contains(fields[5], '%'), 100, 1) AS mixed_rate
    FROM (
        SELECT 'csv' AS source, * FROM csv_records
        UNION ALL BY NAME
        SELECT 'intake' AS source, list_value(*COLUMNS(*)) AS fields FROM loan_intake
    )
),

-- The same under the loan columns. int_rate takes fractions only, mixed_rate percents as well.
typed_loans AS (
    SELECT
        *,
        fields[1] AS id, fields[2] AS purpose, doubles[3] AS installment, doubles[4] AS log_annual_inc,
        doubles[5] AS int_rate, doubles[6] AS dti, ints[7] AS fico, doubles[8] AS revol_util,
        ints[9] AS not_fully_paid
    FROM text_loans
),

loan_columns(column_no, column_name) AS (
    VALUES
        (1, 'id'), (2, 'purpose'), (3, 'installment'), (4, 'log_annual_inc'), (5, 'int_rate'), (6, 'dti'),
        (7, 'fico'), (8, 'revol_util'), (9, 'not_fully_paid')
),

-- One row for each of the nine fields of every loan that came as text.
text_fields AS (
    SELECT
        *,
        fields[column_no] AS text,
        if(column_name IN ('fico', 'not_fully_paid'), ints[column_no], doubles[column_no]) AS number
    FROM (SELECT *, unnest(range(1, 10))::INTEGER AS column_no FROM text_loans)
    JOIN loan_columns USING (column_no)
),

-- For each column of the raw feed, the number of rows in which it is neither null nor NaN.
filled_counts AS (
    UNPIVOT (
        SELECT
            count(COLUMNS('^(id|purpose|fico|not_fully_paid|broker_id|issued_on|updated_at|note)$')),
            count(if(NOT isnan(COLUMNS('installment|log_annual_inc|int_rate|dti|revol_util')), 1, NULL))
        FROM loans
    ) ON COLUMNS(*) INTO NAME column_name VALUE non_null
),

null_shares AS (
    SELECT column_name, non_null, (row_count - non_null) / nullif(row_count, 0) AS null_share
    FROM (SELECT *, (SELECT count(*) FROM loans) AS row_count FROM filled_counts)
),

normalized_staged_loans AS (
    SELECT * REPLACE (trim(lower(purpose), ' ') AS purpose) FROM staged_loans
),

-- The staged loans, each with the sorted list of all purposes.
staged_with_purposes AS (
    SELECT
        *,
        (
            SELECT coalesce(list_sort(list(DISTINCT purpose)), [])
            FROM normalized_staged_loans
            WHERE purpose IS NOT NULL
        ) AS purposes
    FROM normalized_staged_loans
),

labelled_loans AS (
    SELECT * FROM staged_loans WHERE not_fully_paid IN (0, 1)
),

verdicts AS (
    SELECT * FROM backtest_scores WHERE label IN (0, 1) AND prediction IN (0, 1)
),

rankable_scores AS (
    SELECT * FROM backtest_scores WHERE label IN (0, 1) AND isfinite(probability)
),

enriched_ledger AS (
    SELECT *, 2 * amount::BIGINT AS amount_double, if(amount > 100, 'High', 'Low') AS category FROM amounts
)
