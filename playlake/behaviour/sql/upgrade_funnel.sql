WITH events AS (
    SELECT * FROM ($timed_events) WHERE userId <> '' AND event_time IS NOT NULL
), step_1 AS (
    SELECT userId, min(event_time) AS at_1 FROM events WHERE page = 'NextSong' AND level = 'free' GROUP BY 1
), step_2 AS (
    SELECT userId, min(event_time) AS at_2 FROM events JOIN step_1 USING (userId)
    WHERE page = 'Upgrade' AND event_time > at_1 GROUP BY 1
), step_3 AS (
    SELECT userId, min(event_time) AS at_3 FROM events JOIN step_2 USING (userId)
    WHERE page = 'Submit Upgrade' AND event_time > at_2 GROUP BY 1
), step_4 AS (
    SELECT userId, min(event_time) AS at_4 FROM events JOIN step_3 USING (userId)
    WHERE page = 'NextSong' AND level = 'paid' AND event_time > at_3 GROUP BY 1
)
SELECT date_trunc('month', at_1)::date AS month_start, count(*) AS free_listeners, count(at_2) AS viewed,
       count(at_3) AS submitted, count(at_4) AS played_paid, count(at_4) / count(*) AS conversion
FROM step_1 LEFT JOIN step_2 USING (userId) LEFT JOIN step_3 USING (userId) LEFT JOIN step_4 USING (userId)
GROUP BY 1
