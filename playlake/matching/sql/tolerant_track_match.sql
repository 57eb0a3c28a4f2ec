-- DuckDB's edit distance counts bytes, so the single edit is tried at every code point instead.
WITH tracks AS (
    SELECT DISTINCT song, artist, length,
           regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g') AS name,
           regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g') AS a
    FROM activity_log
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
), songs AS (
    SELECT song_id, duration,
           regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g') AS name,
           regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') AS b
    FROM song_metadata
    WHERE song_id IS NOT NULL AND title IS NOT NULL
), qualified AS (
    SELECT song, artist, length, song_id, (a <> b)::int AS edits, abs(duration - length) AS seconds_off
    FROM tracks JOIN songs USING (name)
    WHERE abs(duration - length) <= 2
      AND list_bool_or(list_transform(range(len(a) + 1), lambda i: left(a, i) = left(b, i) AND (
              substr(a, i + 2) = substr(b, i + 2) OR substr(a, i + 2) = substr(b, i + 1)
              OR substr(a, i + 1) = substr(b, i + 2))))
)
SELECT song, artist, length, song_id, edits
FROM tracks LEFT JOIN qualified USING (song, artist, length)
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY edits, seconds_off, song_id) = 1
