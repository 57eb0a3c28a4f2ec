WITH kept AS (
    SELECT * FROM activity_log
    WHERE NOT EXISTS (SELECT * FROM erasure_requests WHERE user_id = userId AND user_id <> '')
)
SELECT * EXCLUDE (month, year), month, year FROM (
    WITH activity_log AS (SELECT * FROM kept)
    SELECT 'users' AS table_name, * RENAME (userId AS user_id) FROM ($users_table)
    UNION ALL BY NAME
    SELECT 'songplays' AS table_name, * FROM ($songplays_table)
    UNION ALL BY NAME
    SELECT 'time' AS table_name, * RENAME (time_stamp AS start_time) FROM ($time_table)
)
