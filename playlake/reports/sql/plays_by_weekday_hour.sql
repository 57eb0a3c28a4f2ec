SELECT weekday::int AS weekday, hour::int AS hour, count(start_time) AS plays,
       count(*) FILTER (level = 'free') AS free_plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT nullif(user_id, '')) AS listeners
FROM (SELECT slot // 24 + 1 AS weekday, slot % 24 AS hour FROM range(168) t(slot))
LEFT JOIN ($songplays_table) ON weekday = dayofweek(start_time) + 1 AND hour = hour(start_time)
GROUP BY 1, 2
