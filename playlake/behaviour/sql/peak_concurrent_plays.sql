WITH plays AS (
    SELECT DISTINCT userId, sessionId, event_time, length
    FROM ($timed_events)
    WHERE page = 'NextSong' AND event_time IS NOT NULL AND length BETWEEN 1 AND 86400
), loads AS (
    SELECT instant, change, sum(change) OVER (ORDER BY instant) AS running
    FROM (SELECT event_time AS instant, 1 AS change FROM plays
          UNION ALL
          SELECT event_time + to_seconds(floor(length)), -1 FROM plays)
)
SELECT instant::date AS play_date, count(*) AS started_plays, max(running)::bigint AS peak_plays,
       first(instant ORDER BY running DESC, instant) AS peak_at
FROM loads
WHERE change = 1
GROUP BY 1
