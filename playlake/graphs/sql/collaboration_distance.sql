WITH RECURSIVE credits AS MATERIALIZED (
    SELECT DISTINCT artist_name, trim(piece, ' ') AS performer
    FROM (SELECT artist_name, unnest(string_split(artist_name, ';')) AS piece FROM song_metadata)
    WHERE trim(piece, ' ') <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.performer, b.performer AS partner FROM credits a JOIN credits b USING (artist_name)
), degrees AS MATERIALIZED (
    SELECT performer, count(*) - 1 AS partners FROM links GROUP BY performer
), reached(performer, hops) USING KEY (performer) AS (
    SELECT * FROM (SELECT performer, 0 FROM degrees ORDER BY partners DESC, performer LIMIT 1)
    UNION ALL
    SELECT DISTINCT partner, hops + 1
    FROM reached JOIN links USING (performer)
    WHERE partner NOT IN (SELECT performer FROM recurring.reached)
)
SELECT performer, partners, hops FROM degrees LEFT JOIN reached USING (performer)
