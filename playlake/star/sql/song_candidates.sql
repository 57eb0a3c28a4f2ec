-- Each song under every name that its artist id is known by.
SELECT DISTINCT s.song_id, s.artist_id, s.title, a.artist_name, s.duration,
       s.title || a.artist_name || s.duration::varchar AS match_key
FROM song_metadata s
JOIN (SELECT DISTINCT artist_id, artist_name FROM song_metadata) a USING (artist_id)
