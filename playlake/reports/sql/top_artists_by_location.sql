WITH counts AS (
    SELECT location, artist_id, count(*) AS plays
    FROM ($songplays_table)
    WHERE artist_id IS NOT NULL AND location <> ''
    GROUP BY ALL
)
SELECT location, artist_id,
       (row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist_id))::int AS artist_rank, plays,
       plays / sum(plays) OVER (PARTITION BY location) AS local_share,
       local_share / (sum(plays) OVER (PARTITION BY artist_id) / sum(plays) OVER ()) AS lift
FROM counts
QUALIFY artist_rank <= 5
