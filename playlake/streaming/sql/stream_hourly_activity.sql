SELECT date_trunc('hour', event_time) AS hour_start, level, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors
FROM (SELECT DISTINCT * FROM ($timed_events))
WHERE event_time IS NOT NULL
GROUP BY ALL
