SELECT
    make_timestamp(epoch_us(updated_at))::DATE AS feed_day,
    count(*) AS row_count,
    avg((purpose IS NULL)::INT) AS null_purpose_share,
    avg((not_fully_paid IS NULL)::INT) AS null_label_share,
    sum(not_fully_paid) / count(*) AS default_rate
FROM loans
WHERE updated_at IS NOT NULL
GROUP BY feed_day
