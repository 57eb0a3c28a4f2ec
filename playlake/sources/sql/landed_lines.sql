-- The non-blank lines of both feeds' files; record is the line if it is a JSON object.
WITH files AS (
    SELECT 'song_data' AS feed, * FROM song_files
    UNION ALL
    SELECT 'log_data', * FROM log_files
), split AS (
    SELECT feed, path, string_split(content, chr(10)) AS lines
    FROM files
    WHERE starts_with(path, feed || '/') AND regexp_full_match(path, '.*/[^._/][^/]*\.json')
), lines AS (
    SELECT feed, path, unnest(range(1, len(lines) + 1)) AS line_no, unnest(lines) AS line FROM split
)
SELECT feed, path, line_no, regexp_replace(line, '\r\z', '') AS line,
       CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
FROM lines
WHERE regexp_matches(line, '[^ \t\r]')
