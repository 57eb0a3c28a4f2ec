WITH plays AS (
    SELECT userId AS user_id, event_time AS started, event_time + to_seconds(floor(length)) AS ended
    FROM ($timed_events)
    WHERE page = 'NextSong' AND userId <> '' AND event_time IS NOT NULL AND length BETWEEN 1 AND 86400
), pieces AS (
    SELECT user_id, listen_date, epoch_ms(greatest(started, listen_date)) AS start_ms,
           epoch_ms(least(ended, listen_date + 1)) AS end_ms
    FROM (SELECT *, unnest([started::date, started::date + 1]) AS listen_date FROM plays)
    WHERE ended > listen_date AND year(listen_date) <= 9999
), gains AS (
    SELECT user_id, listen_date, end_ms - greatest(start_ms, max(end_ms) OVER (
               PARTITION BY user_id, listen_date ORDER BY start_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) AS gain
    FROM pieces
)
SELECT user_id, listen_date, sum(gain)::bigint AS listening_ms FROM gains WHERE gain > 0 GROUP BY ALL
