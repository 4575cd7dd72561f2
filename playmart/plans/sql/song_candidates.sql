SELECT DISTINCT
    song_id, title, artist_id, year::VARCHAR AS year, duration,
    (title || artist_id) IS NULL OR year IS NULL OR duration IS NULL AS rejected
FROM staging_songs
WHERE song_id IS NOT NULL
