-- How often one artist is directly followed by another in a session.
WITH plays AS (
    SELECT DISTINCT userId, sessionId, ts, artist
    FROM activity_log
    WHERE page = 'NextSong' AND userId <> '' AND sessionId IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL
), steps AS (
    SELECT artist AS src, lead(artist) OVER (PARTITION BY userId, sessionId ORDER BY ts, artist) AS dst FROM plays
)
SELECT src, dst, count(*) AS weight FROM steps WHERE src <> dst GROUP BY ALL
