WITH flagged AS (
    SELECT purpose, not_fully_paid AS label, if(dti > 20 OR fico < 700 OR revol_util > 80, 1, 0) AS flag
    FROM cleaned_loans
    WHERE not_fully_paid IN (0, 1)
)
SELECT
    purpose,
    count(*) FILTER (flag = 1 AND label = 1) AS true_positives,
    count(*) FILTER (flag = 1 AND label = 0) AS false_positives,
    count(*) FILTER (flag = 0 AND label = 1) AS false_negatives,
    count(*) FILTER (flag = 0 AND label = 0) AS true_negatives,
    coalesce(avg(label) FILTER (flag = 1), 0) AS "precision",
    coalesce(avg(flag) FILTER (label = 1), 0) AS recall
FROM flagged
GROUP BY purpose
