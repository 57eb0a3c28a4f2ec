WITH all_songs AS (SELECT * FROM song_metadata UNION ALL SELECT * FROM song_delta),
old_fact AS ($songplays_table),
new_fact AS (WITH song_metadata AS (SELECT * FROM all_songs) SELECT * FROM ($songplays_table))
SELECT 'added' AS outcome, * FROM (SELECT * FROM new_fact EXCEPT SELECT * FROM old_fact)
UNION ALL
SELECT 'removed', * FROM (SELECT * FROM old_fact EXCEPT SELECT * FROM new_fact)
