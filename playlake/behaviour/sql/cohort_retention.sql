WITH plays AS (
    SELECT userId, date_trunc('week', event_time)::date AS week
    FROM ($timed_events)
    WHERE page = 'NextSong' AND userId <> '' AND event_time IS NOT NULL
), cohorts AS (
    SELECT userId, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM plays GROUP BY userId
)
SELECT cohort_week, ((week - cohort_week) // 7)::int AS weeks_since, count(DISTINCT userId) AS active_listeners,
       cohort_size, active_listeners / cohort_size AS retention
FROM plays JOIN cohorts USING (userId)
GROUP BY cohort_week, weeks_since, cohort_size
