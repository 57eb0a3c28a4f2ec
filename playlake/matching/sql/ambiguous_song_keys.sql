SELECT match_key, count(DISTINCT (song_id, artist_id)) AS targets,
       count(DISTINCT (title, artist_name, duration)) AS splits,
       (SELECT count(*) FROM activity_log
        WHERE page = 'NextSong' AND song || artist || length::varchar = match_key) AS plays
FROM ($song_candidates)
WHERE match_key IS NOT NULL
GROUP BY match_key
HAVING targets > 1
