-- The log with each event's UTC time, which is null outside the years 1 to 9999.
SELECT *, epoch_ms(CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN ts END) AS event_time
FROM activity_log
