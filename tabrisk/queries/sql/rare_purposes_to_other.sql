SELECT row_id, if(was_rare, 'other', purpose) AS purpose, was_rare
FROM (
    SELECT
        *,
        purpose IS NOT NULL AND 100 * count(*) OVER (PARTITION BY purpose) < count(purpose) OVER ()
            AS was_rare
    FROM normalized_staged_loans
)
