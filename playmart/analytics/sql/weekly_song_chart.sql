WITH counts AS (
    SELECT
        date_trunc('week', start_time)::DATE AS week_start, song_id,
        count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM ${facts}
    GROUP BY ALL
),
placed AS (
    SELECT
        week_start,
        (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, listeners DESC, song_id))
            ::INTEGER AS position,
        song_id, plays, listeners
    FROM counts
)
SELECT now.*, earlier.position AS previous_position
FROM placed AS now
LEFT JOIN placed AS earlier
    ON earlier.song_id = now.song_id AND earlier.week_start = now.week_start - 7
WHERE now.position <= 10
