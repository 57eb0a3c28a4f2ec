WITH numbers(feed, field, whole) AS (
    VALUES ('song_data', 'artist_latitude', false), ('song_data', 'artist_longitude', false),
           ('song_data', 'duration', false), ('song_data', 'num_songs', true), ('song_data', 'year', true),
           ('log_data', 'itemInSession', true), ('log_data', 'length', false),
           ('log_data', 'registration', false), ('log_data', 'sessionId', true),
           ('log_data', 'status', true), ('log_data', 'ts', true)
), fields AS (
    SELECT *, json_type(record, field) AS kind FROM ($landed_lines) JOIN numbers USING (feed)
)
SELECT feed, path, line_no, CASE WHEN record IS NULL THEN 'malformed' ELSE 'mistyped' END AS reason,
       string_agg(field, ',' ORDER BY field) FILTER (record IS NOT NULL) AS bad_fields, line AS raw_line
FROM fields
WHERE record IS NULL
   OR kind NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
   OR whole AND (kind = 'DOUBLE' OR kind = 'UBIGINT' AND try_cast(record ->> field AS bigint) IS NULL)
GROUP BY feed, path, line_no, record, line
