WITH song_metadata AS ($scan_song_json)
SELECT 'songs' AS table_name, * FROM ($songs_table)
UNION ALL BY NAME
SELECT 'artists' AS table_name, * FROM ($artists_table)
