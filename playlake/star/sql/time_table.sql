SELECT start_time AS time_stamp, hour(start_time)::int AS hour, dayofyear(start_time)::int AS day,
       weekofyear(start_time)::int AS weekofyear, month, year, dayofweek(start_time)::int + 1 AS weekday
FROM ($songplays_table)
