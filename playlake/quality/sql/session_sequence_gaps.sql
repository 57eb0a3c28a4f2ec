WITH steps AS (
    SELECT sessionId AS session_id, itemInSession AS item,
           lag(itemInSession, 1, -1) OVER (PARTITION BY sessionId ORDER BY itemInSession) AS previous
    FROM activity_log
    WHERE sessionId IS NOT NULL AND itemInSession >= 0
)
SELECT session_id, previous + 1 AS first_missing, item - 1 AS last_missing, item - 1 - previous AS missing_events
FROM steps
WHERE item - 1 > previous
