WITH columns AS (
    SELECT 'activity_log' AS feed, column_name, column_type FROM (DESCRIBE activity_log)
    UNION ALL
    SELECT 'song_metadata', column_name, column_type FROM (DESCRIBE song_metadata)
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::varchar FROM activity_log)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT * FROM (SELECT COLUMNS(*)::varchar FROM song_metadata)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
)
SELECT feed, column_name, count(name) AS row_count, count(name) - count(text) AS null_count,
       count(DISTINCT CASE WHEN column_type = 'DOUBLE' AND text = '-0.0' THEN '0.0' ELSE text END) AS distinct_count,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (text = '') END AS empty_count,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(text))::int END AS max_length
FROM columns LEFT JOIN cells ON name = column_name
GROUP BY feed, column_name, column_type
