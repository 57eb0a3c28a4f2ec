SELECT userId, firstName, lastName, gender, level, ts AS last_ts
FROM activity_log
WHERE page = 'NextSong'
QUALIFY row_number() OVER (
    PARTITION BY userId, firstName, lastName, gender ORDER BY ts DESC NULLS LAST, level NULLS LAST
) = 1
