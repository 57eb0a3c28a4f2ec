WITH plays AS (
    SELECT *, start_time::date AS day FROM ($songplays_table) WHERE start_time IS NOT NULL AND user_id <> ''
), days AS (
    SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::int AS streak
    FROM (SELECT DISTINCT user_id, day FROM plays)
)
SELECT user_id, count(*) AS plays, count(DISTINCT session_id) AS sessions, count(DISTINCT song_id) AS songs,
       min(start_time) AS first_play, max(start_time) AS last_play, count(DISTINCT day)::int AS active_days,
       (SELECT count(*) FROM days d WHERE d.user_id = p.user_id
        GROUP BY streak ORDER BY 1 DESC LIMIT 1)::int AS longest_streak,
       (SELECT artist_id FROM plays a WHERE a.user_id = p.user_id AND artist_id IS NOT NULL
        GROUP BY artist_id ORDER BY count(*) DESC, artist_id LIMIT 1) AS top_artist_id
FROM plays p
GROUP BY user_id
