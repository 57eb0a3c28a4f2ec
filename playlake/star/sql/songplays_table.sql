SELECT DISTINCT event_time AS start_time, userId AS user_id, level, song_id, artist_id,
       sessionId AS session_id, location, userAgent AS user_agent,
       month(event_time)::int AS month, year(event_time)::int AS year
FROM ($timed_events) p
LEFT JOIN ($song_candidates) c ON p.song || p.artist || p.length::varchar = c.match_key
WHERE page = 'NextSong'
