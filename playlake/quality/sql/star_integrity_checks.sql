WITH songplays AS ($songplays_table), ids AS (
    SELECT table_name AS dimension, nullif(id, '') AS id FROM ($stored_ids)
), facts AS (
    SELECT 'songs' AS dimension, song_id AS id FROM songplays
    UNION ALL SELECT 'artists', artist_id FROM songplays
    UNION ALL SELECT 'users', user_id FROM songplays
    UNION ALL SELECT 'time', start_time::varchar FROM songplays
), checks AS (
    SELECT name AS dimension,
           (SELECT count(*) FROM ids WHERE dimension = name) AS row_count,
           (SELECT count(*) FROM ids WHERE dimension = name AND id IS NULL) AS missing_id_rows,
           (SELECT count(id) FROM (SELECT dimension, id FROM ids GROUP BY ALL HAVING count(*) > 1)
            WHERE dimension = name) AS repeated_ids,
           (SELECT count(*) FROM facts ANTI JOIN ids USING (dimension, id) WHERE dimension = name) AS facts_unjoined,
           (SELECT count(*) FROM facts JOIN ids USING (dimension, id) WHERE dimension = name) AS joined_rows
    FROM (VALUES ('songs'), ('artists'), ('users'), ('time')) t(name)
)
SELECT *, missing_id_rows = 0 AND repeated_ids = 0 AS key_ok FROM checks
