SELECT start_time::date AS play_date, count(*) AS plays,
       count(DISTINCT nullif(user_id, '')) AS listeners, count(DISTINCT song_id) AS songs
FROM ($songplays_table)
WHERE year = 2019 AND month = 12
GROUP BY 1
