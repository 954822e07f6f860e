WITH arrivals AS (
    SELECT id, coalesce(updated_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00', false) AS delivered FROM loans
),
actions AS (
    SELECT
        id,
        CASE WHEN bool_and(delivered) THEN 'inserted' WHEN bool_or(delivered) THEN 'updated' ELSE 'kept' END
            AS merge_action
    FROM arrivals
    GROUP BY id
)
SELECT * FROM latest_loans JOIN actions USING (id)
