WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start, song, artist
    FROM ($timed_events)
    WHERE page = 'NextSong' AND event_time IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song, artist))::int AS track_rank,
       song, artist, count(*) AS plays
FROM windowed
WHERE year(window_start) >= 1
GROUP BY window_start, song, artist
QUALIFY track_rank <= 10
