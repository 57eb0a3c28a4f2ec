WITH plays AS (
    SELECT date_trunc('month', start_time)::date AS month_start, f.level, gender, user_id
    FROM ($songplays_table) f LEFT JOIN ($users_declared) USING (user_id)
)
SELECT grouping(month_start, level, gender)::int AS rolled_up, month_start, level, gender,
       count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners
FROM plays
GROUP BY CUBE (month_start, level, gender)
HAVING count(*) > 0
