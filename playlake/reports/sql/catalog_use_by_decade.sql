WITH songs AS (
    SELECT song_id, max(year) FILTER (year > 0) // 10 * 10 AS decade
    FROM song_metadata WHERE song_id IS NOT NULL GROUP BY song_id
)
SELECT decade, count(DISTINCT s.song_id) AS songs, count(*) FILTER (f.song_id IS NULL) AS unplayed_songs,
       count(f.song_id) AS plays
FROM songs s LEFT JOIN ($songplays_table) f ON s.song_id = f.song_id
GROUP BY decade
