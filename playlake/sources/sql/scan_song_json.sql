SELECT path,
       record ->> 'artist_id' AS artist_id,
       CASE WHEN json_type(record, 'artist_latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN cast(record ->> 'artist_latitude' AS double) END AS artist_latitude,
       record ->> 'artist_location' AS artist_location,
       CASE WHEN json_type(record, 'artist_longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN cast(record ->> 'artist_longitude' AS double) END AS artist_longitude,
       record ->> 'artist_name' AS artist_name,
       CASE WHEN json_type(record, 'duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN cast(record ->> 'duration' AS double) END AS duration,
       CASE WHEN json_type(record, 'num_songs') LIKE '%BIGINT'
            THEN try_cast(record ->> 'num_songs' AS bigint) END AS num_songs,
       record ->> 'song_id' AS song_id,
       record ->> 'title' AS title,
       CASE WHEN json_type(record, 'year') LIKE '%BIGINT'
            THEN try_cast(record ->> 'year' AS bigint) END AS year
FROM ($landed_lines)
WHERE feed = 'song_data'
