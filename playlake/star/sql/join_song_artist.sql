SELECT song_id, title, artist_id, year, duration, artist_name, artist_location, artist_latitude, artist_longitude
FROM ($songs_table) JOIN ($artists_table) USING (artist_id)
