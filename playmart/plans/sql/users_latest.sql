SELECT
    userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
FROM staging_events
WHERE page = 'NextSong' AND (userid || firstname || lastname || gender || level) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userid ORDER BY ts DESC NULLS LAST, firstname, lastname, gender, level
) = 1
