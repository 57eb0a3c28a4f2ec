WITH RECURSIVE edges AS MATERIALIZED (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM ($artist_moves)
), nodes AS MATERIALIZED (
    SELECT artist, artist NOT IN (SELECT src FROM edges) AS is_dead_end, count(*) OVER () AS n
    FROM (SELECT src AS artist FROM edges UNION SELECT dst FROM edges)
), scores(iteration, artist, score) AS (
    SELECT 0, artist, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, artist,
           0.15::double / n + 0.85::double * (coalesce(inflow, 0) + sum(score * is_dead_end::int) OVER () / n)
    FROM scores
    JOIN nodes USING (artist)
    LEFT JOIN (SELECT dst, sum(score * share) AS inflow FROM scores JOIN edges ON src = artist GROUP BY dst)
      ON dst = artist
    WHERE iteration < 20
)
SELECT artist, score FROM scores WHERE iteration = 20
