WITH all_songs AS (SELECT * FROM song_metadata UNION ALL SELECT * FROM song_delta),
all_events AS (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_delta)
SELECT * FROM (
    WITH song_metadata AS (SELECT * FROM all_songs), activity_log AS (SELECT * FROM all_events)
    SELECT * FROM ($partition_counts)
)
