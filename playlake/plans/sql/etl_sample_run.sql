WITH first_files AS (
    SELECT path FROM song_files
    WHERE starts_with(path, 'song_data/') AND regexp_full_match(path, '.*/[^._/][^/]*\.json')
    ORDER BY path LIMIT 50
), song_metadata AS (
    SELECT * FROM ($scan_song_json) WHERE path IN (SELECT path FROM first_files)
), activity_log AS ($scan_log_json)
SELECT * FROM ($table_counts)
