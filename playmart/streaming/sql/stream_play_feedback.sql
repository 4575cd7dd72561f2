SELECT DISTINCT
    userid AS user_id, sessionid AS session_id, r.page AS reaction, r.ts AS reacted_at,
    p.ts AS played_at, p.artist, p.song
FROM staging_events AS p
JOIN staging_events AS r USING (userid, sessionid)
WHERE p.page = 'NextSong' AND p.artist IS NOT NULL AND p.song IS NOT NULL
    AND r.page IN ('Like', 'Dislike', 'Error')
    AND r.ts >= p.ts
    AND epoch_us(r.ts) - epoch_us(p.ts) < p.length::HUGEINT * 1000000
