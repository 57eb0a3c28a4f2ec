SELECT userId AS user_id, sessionId AS session_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       max(ts) - min(ts) AS duration_ms, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       list(page ORDER BY ts, itemInSession NULLS LAST, page NULLS LAST)[1] AS entry_page,
       list(page ORDER BY ts, itemInSession NULLS LAST, page NULLS LAST)[-1] AS exit_page
FROM (SELECT DISTINCT * FROM ($timed_events))
WHERE userId <> '' AND sessionId IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
