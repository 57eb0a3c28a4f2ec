SELECT sha256(array_to_string(list_transform(
           [epoch_ms(start_time)::varchar, user_id, level, song_id, artist_id,
            session_id::varchar, location, user_agent],
           lambda piece: coalesce(strlen(piece) || ':' || piece, '-')
       ), '')) AS songplay_id, *
FROM ($songplays_table)
