WITH counts AS (
    SELECT song_id, count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners
    FROM ($songplays_table)
    GROUP BY song_id
), names AS (
    SELECT song_id, min(title) AS title, min(artist_name) AS artist_name FROM song_metadata GROUP BY song_id
)
SELECT (row_number() OVER (ORDER BY plays DESC, song_id))::int AS song_rank,
       song_id, title, artist_name, plays, listeners
FROM counts JOIN names USING (song_id)
QUALIFY song_rank <= 100
