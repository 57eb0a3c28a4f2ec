WITH heard AS ($session_artists), pairs AS (
    SELECT userId, sessionId, a.artist AS artist_1, b.artist AS artist_2
    FROM heard a JOIN heard b USING (userId, sessionId)
    WHERE a.artist < b.artist
    QUALIFY count(*) OVER (PARTITION BY artist_1, artist_2) >= 20
)
SELECT artist_1, artist_2, NULL::varchar AS artist_3, count(*) AS sessions FROM pairs GROUP BY 1, 2
UNION ALL
SELECT artist_1, artist_2, artist, count(*)
FROM pairs JOIN heard USING (userId, sessionId)
WHERE artist > artist_2
GROUP BY 1, 2, 3
HAVING count(*) >= 20
