SELECT
    userid AS user_id,
    avg((hour(ts) // 6 = 0)::INTEGER) AS night,
    avg((hour(ts) // 6 = 1)::INTEGER) AS morning,
    avg((hour(ts) // 6 = 2)::INTEGER) AS afternoon,
    avg((hour(ts) // 6 = 3)::INTEGER) AS evening
FROM (SELECT DISTINCT userid, ts FROM staging_events WHERE page = 'NextSong')
WHERE userid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid
