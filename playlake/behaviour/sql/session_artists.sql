SELECT DISTINCT userId, sessionId, artist
FROM activity_log
WHERE page = 'NextSong' AND userId <> '' AND sessionId IS NOT NULL AND artist IS NOT NULL
