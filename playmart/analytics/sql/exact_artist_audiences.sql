SELECT artist, count(*) AS play_rows, count(DISTINCT userid) AS listeners
FROM staging_events
WHERE page = 'NextSong' AND artist IS NOT NULL AND userid IS NOT NULL
GROUP BY artist
