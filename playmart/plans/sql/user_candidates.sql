SELECT DISTINCT
    userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
    (firstname || lastname || gender || level) IS NULL AS rejected
FROM staging_events
WHERE page = 'NextSong' AND userid IS NOT NULL
