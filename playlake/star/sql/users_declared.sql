SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM activity_log
WHERE page = 'NextSong' AND userId <> ''
QUALIFY row_number() OVER (
    PARTITION BY userId
    ORDER BY ts DESC NULLS LAST, level NULLS LAST, firstName NULLS LAST, lastName NULLS LAST, gender NULLS LAST
) = 1
