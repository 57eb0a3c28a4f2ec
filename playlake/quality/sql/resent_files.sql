SELECT path, first_value(path) OVER copies AS original_path, strlen(content) AS size_bytes,
       epoch_ms(landed_at) - epoch_ms(first_value(landed_at) OVER copies) AS delay_ms
FROM (SELECT * FROM song_files UNION ALL SELECT * FROM log_files)
WHERE content <> ''
WINDOW copies AS (PARTITION BY content ORDER BY epoch_ms(landed_at), path)
QUALIFY path <> original_path
