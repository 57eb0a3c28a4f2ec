WITH logged AS (
    SELECT event_time::date AS event_date, count(*) AS log_rows, count(*) FILTER (page = 'NextSong') AS plays,
           count(match_key) FILTER (page = 'NextSong') AS matched_plays
    FROM ($timed_events)
    LEFT JOIN (SELECT DISTINCT match_key FROM ($song_candidates)) ON song || artist || length::varchar = match_key
    GROUP BY 1
), facts AS (
    SELECT start_time::date AS fact_date, count(*) AS fact_rows FROM ($songplays_table) GROUP BY 1
)
SELECT logged.*, coalesce(fact_rows, 0) AS fact_rows, matched_plays / nullif(plays, 0) AS match_rate
FROM logged LEFT JOIN facts ON event_date IS NOT DISTINCT FROM fact_date
