WITH activity_log AS ($scan_log_json), delays AS (
    SELECT (epoch_ms(epoch_ms(landed_at))::date - event_time::date)::int AS days_late,
           count(*) AS records, count(DISTINCT path) AS files
    FROM ($timed_events) JOIN log_files USING (path)
    WHERE event_time IS NOT NULL
    GROUP BY 1
)
SELECT *, sum(records) OVER (ORDER BY days_late) / sum(records) OVER () AS cumulative_share FROM delays
