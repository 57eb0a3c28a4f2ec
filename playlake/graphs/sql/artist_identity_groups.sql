WITH RECURSIVE names AS MATERIALIZED (
    SELECT DISTINCT artist_id, nullif(trim(lower(artist_name), ' '), '') AS name
    FROM song_metadata WHERE artist_id IS NOT NULL
), reach(artist_id, other) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT r.artist_id, b.artist_id FROM reach r JOIN names a ON a.artist_id = r.other JOIN names b USING (name)
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY artist_id
