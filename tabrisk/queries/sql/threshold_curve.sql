SELECT DISTINCT
    scorecard,
    probability AS threshold,
    (sum(label) OVER above)::BIGINT AS true_positives,
    (sum(1 - label) OVER above)::BIGINT AS false_positives,
    avg(label) OVER above AS "precision",
    true_positives / nullif(sum(label) OVER whole, 0) AS recall,
    false_positives / nullif(sum(1 - label) OVER whole, 0) AS false_positive_rate
FROM rankable_scores
WINDOW above AS (PARTITION BY scorecard ORDER BY probability DESC), whole AS (PARTITION BY scorecard)
