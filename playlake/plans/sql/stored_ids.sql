-- Every row of the five tables: its table, its partition and its id.
SELECT 'songs' AS table_name, year, NULL::int AS month, song_id AS id FROM ($songs_table)
UNION ALL SELECT 'artists', NULL, NULL, artist_id FROM ($artists_table)
UNION ALL SELECT 'users', NULL, NULL, userId FROM ($users_table)
UNION ALL SELECT 'songplays', year, month, song_id FROM ($songplays_table)
UNION ALL SELECT 'time', year, month, time_stamp::varchar FROM ($time_table)
