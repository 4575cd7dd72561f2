SELECT DISTINCT userid, ts::DATE AS day
FROM staging_events
WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
