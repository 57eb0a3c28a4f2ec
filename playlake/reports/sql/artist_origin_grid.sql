WITH homes AS (
    SELECT artist_id, (floor(artist_latitude / 5) * 5)::int AS cell_latitude,
           (floor(artist_longitude / 5) * 5)::int AS cell_longitude
    FROM song_metadata
    WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_latitude, artist_longitude) = 1
)
SELECT cell_latitude, cell_longitude, count(DISTINCT a.artist_id) AS artists, count(f.artist_id) AS plays
FROM (SELECT DISTINCT artist_id FROM song_metadata WHERE artist_id IS NOT NULL) a
LEFT JOIN homes h ON a.artist_id = h.artist_id
LEFT JOIN ($songplays_table) f ON a.artist_id = f.artist_id
GROUP BY ALL
