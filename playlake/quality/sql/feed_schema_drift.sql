WITH expected AS (
    SELECT 'log_data' AS feed, column_name AS field, true AS in_schema FROM (DESCRIBE activity_log)
    UNION ALL
    SELECT 'song_data', column_name, true FROM (DESCRIBE song_metadata)
), objects AS (
    SELECT feed, path, list_distinct(json_keys(record)) AS fields FROM ($landed_lines) WHERE record IS NOT NULL
), seen AS (
    SELECT feed, field, count(*) AS records, count(DISTINCT path) AS files, min(path) AS first_path
    FROM (SELECT feed, path, unnest(fields) AS field FROM objects)
    GROUP BY ALL
)
SELECT feed, field, coalesce(in_schema, false) AS in_schema, coalesce(records, 0) AS records,
       coalesce(total, 0) - coalesce(records, 0) AS records_without, coalesce(files, 0) AS files, first_path
FROM expected FULL JOIN seen USING (feed, field)
LEFT JOIN (SELECT feed, count(*) AS total FROM objects GROUP BY feed) USING (feed)
