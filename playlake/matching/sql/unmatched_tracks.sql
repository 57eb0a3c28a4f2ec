WITH candidates AS ($song_candidates), tracks AS (
    SELECT song, artist, length, count(*) AS plays, count(DISTINCT nullif(userId, '')) AS listeners
    FROM (SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong')
    ANTI JOIN candidates ON song || artist || length::varchar = match_key
    GROUP BY ALL
)
SELECT song, artist, length,
       CASE WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'missing_field'
            WHEN EXISTS (SELECT 1 FROM candidates WHERE title = song AND artist_name = artist) THEN 'length_differs'
            WHEN EXISTS (SELECT 1 FROM candidates WHERE artist_name = artist) THEN 'unknown_title'
            ELSE 'unknown_artist' END AS reason,
       plays, listeners
FROM tracks
