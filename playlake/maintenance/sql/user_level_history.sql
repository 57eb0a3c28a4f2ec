WITH all_events AS (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_delta),
instants AS (
    WITH activity_log AS (SELECT * FROM all_events)
    SELECT userId AS user_id, event_time, min(level) AS level
    FROM ($timed_events)
    WHERE page = 'NextSong' AND userId <> '' AND event_time IS NOT NULL AND level IS NOT NULL
    GROUP BY 1, 2
), starts AS (
    SELECT * FROM instants
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, (row_number() OVER in_time)::int AS version, level, event_time AS valid_from,
       lead(event_time) OVER in_time AS valid_to, lead(event_time) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time)
