WITH chosen AS (
    SELECT delivered, song_id, title, artist_id, year, duration
    FROM (SELECT false AS delivered, * FROM song_metadata UNION ALL SELECT true, * FROM song_delta)
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivered, song_id
        ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title NULLS LAST, artist_id NULLS LAST
    ) = 1
)
SELECT song_id, title, artist_id, year, duration,
       CASE WHEN NOT delivered THEN 'unchanged'
            WHEN count(*) OVER (PARTITION BY song_id) = 1 THEN 'inserted'
            WHEN count(*) OVER (PARTITION BY song_id, title, artist_id, year, duration) = 1 THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM chosen
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY delivered DESC) = 1
