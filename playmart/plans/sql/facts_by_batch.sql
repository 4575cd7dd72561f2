-- The facts, without ids, each with the first delivery that gave it.
SELECT
    ts AS start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id,
    artist_location AS location, useragent AS user_agent, min(batch) AS batch
FROM ${delivered_events}
JOIN staging_songs ON song = title AND artist = artist_name AND length = round(duration)
WHERE ts IS NOT NULL AND (userid || level || song_id || artist_id || sessionid) IS NOT NULL
GROUP BY ALL
