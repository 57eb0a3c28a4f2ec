WITH all_events AS (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_delta)
SELECT * FROM (WITH activity_log AS (SELECT * FROM all_events) SELECT * FROM ($songplays_table))
