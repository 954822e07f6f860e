SELECT scorecard, count(*) AS row_count, avg((label - probability) ** 2) AS mse
FROM rankable_scores
GROUP BY scorecard
