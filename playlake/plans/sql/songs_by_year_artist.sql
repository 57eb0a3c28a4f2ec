WITH song_metadata AS ($scan_song_json)
SELECT year, nullif(artist_id, '') AS artist_id, count(*) AS row_count FROM ($songs_table) GROUP BY 1, 2
