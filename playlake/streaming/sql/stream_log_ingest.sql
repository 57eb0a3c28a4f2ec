WITH activity_log AS ($scan_log_json)
SELECT event_time::date AS event_date, page, count(*) AS records FROM ($timed_events) GROUP BY ALL
