WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS sessions FROM ($session_artists)
), pairs AS (
    SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard a JOIN heard b USING (userId, sessionId)
    WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions
    HAVING count(*) >= 3
)
SELECT artist, related_artist,
       (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, related_artist))::int AS related_rank,
       shared_sessions, similarity
FROM pairs
QUALIFY related_rank <= 5
