WITH song_metadata AS ($scan_song_json), activity_log AS ($scan_log_json)
SELECT * FROM ($partition_counts)
