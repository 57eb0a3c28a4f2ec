WITH plays AS (
    SELECT DISTINCT userId, sessionId, ts, song, artist
    FROM activity_log
    WHERE page = 'NextSong' AND userId <> '' AND sessionId IS NOT NULL AND ts IS NOT NULL
      AND song IS NOT NULL AND artist IS NOT NULL
), steps AS (
    SELECT song, artist, lead(song) OVER played AS next_song, lead(artist) OVER played AS next_artist
    FROM plays
    WINDOW played AS (PARTITION BY userId, sessionId ORDER BY ts, song, artist)
)
SELECT song, artist,
       (row_number() OVER (PARTITION BY song, artist ORDER BY count(*) DESC, next_song, next_artist))::int AS next_rank,
       next_song, next_artist, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY song, artist) AS probability
FROM steps
WHERE song <> next_song OR artist <> next_artist
GROUP BY song, artist, next_song, next_artist
QUALIFY next_rank <= 3
