WITH tastes AS (
    SELECT *, count(*) OVER (PARTITION BY userId) AS artists
    FROM (SELECT DISTINCT userId, artist FROM activity_log
          WHERE page = 'NextSong' AND userId <> '' AND artist IS NOT NULL)
    QUALIFY artists >= 10
)
SELECT a.userId AS user_a, b.userId AS user_b, count(*) AS shared_artists,
       count(*) / (a.artists + b.artists - count(*)) AS similarity
FROM tastes a JOIN tastes b USING (artist)
WHERE a.userId < b.userId
GROUP BY a.userId, b.userId, a.artists, b.artists
HAVING similarity >= 0.5
