WITH durations AS (
    SELECT song_id, max(duration) AS duration FROM song_metadata WHERE duration > 0 AND duration <= 86400 GROUP BY 1
), statements AS (
    SELECT year, month, artist_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
           sum(coalesce(duration, 0)) AS total_seconds
    FROM ($songplays_table) LEFT JOIN durations USING (song_id)
    WHERE start_time IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, total_seconds / nullif(sum(total_seconds) OVER (PARTITION BY year, month), 0) AS time_share
FROM statements
