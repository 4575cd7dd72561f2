SELECT
    start_time, f.user_id, f.level, gender, f.song_id, title, duration, f.artist_id,
    a.name AS artist_name, session_id,
    year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month
FROM ${facts} AS f
LEFT JOIN ${users_latest} AS u ON u.user_id = f.user_id
LEFT JOIN ${songs_one_per_key} AS s ON s.song_id = f.song_id
LEFT JOIN ${artists_one_per_key} AS a ON a.artist_id = f.artist_id
