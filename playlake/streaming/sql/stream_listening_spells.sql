WITH plays AS (
    SELECT DISTINCT userId, ts, event_time
    FROM ($timed_events)
    WHERE page = 'NextSong' AND userId <> '' AND event_time IS NOT NULL
), pauses AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS pause FROM plays
), spells AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY userId ORDER BY ts) AS spell FROM pauses
)
SELECT userId AS user_id, min(event_time) AS first_play, max(event_time) AS last_play, count(*) AS plays
FROM spells
GROUP BY userId, spell
