SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_metadata
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY artist_id
    ORDER BY (coalesce(artist_name, '') <> '')::int + (coalesce(artist_location, '') <> '')::int
             + (artist_latitude IS NOT NULL)::int + (artist_longitude IS NOT NULL)::int DESC,
             artist_name NULLS LAST, artist_location NULLS LAST,
             artist_latitude NULLS LAST, artist_longitude NULLS LAST
) = 1
