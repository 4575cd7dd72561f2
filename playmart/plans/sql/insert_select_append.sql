SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM ${delivered_events}
WHERE page = 'NextSong' AND (userid || firstname || lastname || gender || level) IS NOT NULL
GROUP BY userid, firstname, lastname, gender, level, batch
