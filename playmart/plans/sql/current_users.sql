SELECT
    userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
    min(ts) OVER account AS first_ts,
    ts AS last_ts,
    bool_or(level = 'paid') OVER account AS ever_paid,
    min(batch) OVER account AS inserted_batch,
    batch AS updated_batch
FROM ${delivered_events}
WHERE page = 'NextSong'
    AND ts IS NOT NULL
    AND (userid || firstname || lastname || gender || level) IS NOT NULL
WINDOW account AS (PARTITION BY userid)
QUALIFY row_number() OVER (
    PARTITION BY userid ORDER BY ts DESC, firstname, lastname, gender, level, batch
) = 1
