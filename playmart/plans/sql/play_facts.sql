-- The facts from plays alone, with the listener's location and without ids.
SELECT DISTINCT
    ts AS start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id,
    location, useragent AS user_agent
FROM staging_events
JOIN staging_songs ON song = title AND artist = artist_name AND length = round(duration)
WHERE page = 'NextSong'
    AND ts IS NOT NULL
    AND (userid || level || song_id || artist_id || sessionid) IS NOT NULL
