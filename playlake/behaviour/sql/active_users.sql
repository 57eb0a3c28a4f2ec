WITH days AS (
    SELECT DISTINCT userId, event_time::date AS day
    FROM ($timed_events)
    WHERE page = 'NextSong' AND userId <> '' AND event_time IS NOT NULL
)
SELECT activity_date, count(DISTINCT userId) FILTER (day = activity_date) AS active_1d,
       count(DISTINCT userId) FILTER (day > activity_date - 7) AS active_7d,
       count(DISTINCT userId) AS active_28d, active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM days)
JOIN days ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
