SELECT song_id, duration, try_cast(round(duration) AS BIGINT) AS seconds FROM staging_songs
