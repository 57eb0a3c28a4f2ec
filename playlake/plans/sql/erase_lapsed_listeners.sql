WITH lapsed AS (
    SELECT userId FROM activity_log
    WHERE page = 'NextSong' AND userId <> ''
    GROUP BY userId
    HAVING max(ts) < epoch_ms(TIMESTAMP '2020-01-01')
), kept AS (
    SELECT * FROM activity_log ANTI JOIN lapsed USING (userId)
)
SELECT * FROM (WITH activity_log AS (SELECT * FROM kept) SELECT * FROM ($partition_counts))
