SELECT path,
       record ->> 'artist' AS artist,
       record ->> 'auth' AS auth,
       record ->> 'firstName' AS firstName,
       record ->> 'gender' AS gender,
       CASE WHEN json_type(record, 'itemInSession') LIKE '%BIGINT'
            THEN try_cast(record ->> 'itemInSession' AS bigint) END AS itemInSession,
       record ->> 'lastName' AS lastName,
       CASE WHEN json_type(record, 'length') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN cast(record ->> 'length' AS double) END AS length,
       record ->> 'level' AS level,
       record ->> 'location' AS location,
       record ->> 'method' AS method,
       record ->> 'page' AS page,
       CASE WHEN json_type(record, 'registration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN cast(record ->> 'registration' AS double) END AS registration,
       CASE WHEN json_type(record, 'sessionId') LIKE '%BIGINT'
            THEN try_cast(record ->> 'sessionId' AS bigint) END AS sessionId,
       record ->> 'song' AS song,
       CASE WHEN json_type(record, 'status') LIKE '%BIGINT'
            THEN try_cast(record ->> 'status' AS bigint) END AS status,
       CASE WHEN json_type(record, 'ts') LIKE '%BIGINT'
            THEN try_cast(record ->> 'ts' AS bigint) END AS ts,
       record ->> 'userAgent' AS userAgent,
       record ->> 'userId' AS userId
FROM ($landed_lines)
WHERE feed = 'log_data'
