WITH windows AS (
    SELECT
        time_bucket(INTERVAL 6 HOURS, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        artist, userid
    FROM staging_events
    WHERE page = 'NextSong' AND ts IS NOT NULL AND artist IS NOT NULL AND userid IS NOT NULL
),
counts AS (
    SELECT window_start, artist, count(DISTINCT userid) AS listeners FROM windows GROUP BY ALL
)
SELECT
    window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY listeners DESC, artist))::INTEGER
        AS position,
    artist, listeners
FROM counts
QUALIFY position <= 5
