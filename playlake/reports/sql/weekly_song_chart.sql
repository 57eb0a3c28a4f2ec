WITH weeks AS (
    SELECT date_trunc('week', start_time)::date AS week_start, song_id,
           count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM ($songplays_table)
    WHERE start_time IS NOT NULL AND song_id IS NOT NULL AND user_id <> ''
    GROUP BY ALL
), chart AS (
    SELECT week_start, song_id,
           (row_number() OVER (PARTITION BY week_start ORDER BY listeners DESC, plays DESC, song_id))::int AS chart_rank,
           listeners, plays
    FROM weeks
    QUALIFY chart_rank <= 40
)
SELECT c.*, p.chart_rank AS previous_rank,
       (SELECT count(*) FROM chart e WHERE e.song_id = c.song_id AND e.week_start <= c.week_start)::int AS weeks_on_chart
FROM chart c LEFT JOIN chart p ON p.song_id = c.song_id AND p.week_start = c.week_start - 7
