WITH plays AS (
    SELECT DISTINCT userId, sessionId, ts, song, artist
    FROM activity_log
    WHERE page = 'NextSong' AND userId <> '' AND sessionId IS NOT NULL AND ts IS NOT NULL
), gaps AS (
    SELECT *, lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts) - ts::hugeint AS gap
    FROM (SELECT DISTINCT userId, sessionId, ts FROM plays)
)
SELECT song, artist, count(*) AS plays, count(gap) AS judged_plays, count(*) FILTER (gap < 30000) AS skips,
       skips / nullif(judged_plays, 0) AS skip_rate
FROM plays JOIN gaps USING (userId, sessionId, ts)
WHERE song IS NOT NULL AND artist IS NOT NULL
GROUP BY song, artist
