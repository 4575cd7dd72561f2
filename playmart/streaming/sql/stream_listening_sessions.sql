WITH plays AS (
    SELECT DISTINCT userid, ts, artist, song
    FROM staging_events
    WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
),
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY userid ORDER BY ts) + INTERVAL 30 MINUTES AS opens
    FROM plays
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts) AS spell FROM marked
)
SELECT userid AS user_id, min(ts) AS started, max(ts) AS ended, count(*) AS plays
FROM numbered
GROUP BY userid, spell
