SELECT year, month,
       coalesce(nullif(trim(regexp_extract(user_agent, '\(([^;)]*)', 1), ' '), ''), 'unknown') AS platform,
       count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS play_share
FROM ($songplays_table)
WHERE start_time IS NOT NULL
GROUP BY 1, 2, 3
