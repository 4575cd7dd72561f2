SELECT DISTINCT
    ts AS start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id,
    artist_location AS location, useragent AS user_agent,
    ts IS NULL OR (userid || level || song_id || artist_id || sessionid) IS NULL AS rejected
FROM staging_events
JOIN staging_songs ON song = title AND artist = artist_name AND length = round(duration)
