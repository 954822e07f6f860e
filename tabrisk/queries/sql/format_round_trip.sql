SELECT
    unnest(['csv', 'parquet', 'json', 'orc']) AS file_format,
    count(*) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (name <> '') AS named_rows,
    coalesce(sum(length(name)), 0)::BIGINT AS name_chars,
    coalesce(sum(amount), 0)::BIGINT AS amount_sum
FROM amounts
