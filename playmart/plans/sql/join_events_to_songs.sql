SELECT
    ts, userid, page, artist, song, length::BIGINT AS seconds, song_id, artist_id, artist_location
FROM staging_events
JOIN staging_songs ON song = title AND artist = artist_name AND length = round(duration)
