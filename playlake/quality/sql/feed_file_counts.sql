SELECT feed, path,
       starts_with(path, feed || '/') AND regexp_full_match(path, '.*/[^._/][^/]*\.json') AS is_read,
       strlen(content) AS size_bytes, coalesce(records, 0) AS records
FROM (SELECT 'song_data' AS feed, * FROM song_files UNION ALL SELECT 'log_data', * FROM log_files)
LEFT JOIN (SELECT feed, path, count(*) AS records FROM ($landed_lines) GROUP BY ALL) USING (feed, path)
