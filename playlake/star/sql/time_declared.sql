SELECT DISTINCT event_time AS start_time, hour(event_time)::int AS hour, dayofyear(event_time)::int AS day,
       weekofyear(event_time)::int AS week, month(event_time)::int AS month, year(event_time)::int AS year,
       dayofweek(event_time)::int + 1 AS weekday
FROM ($timed_events)
WHERE page = 'NextSong' AND event_time IS NOT NULL
