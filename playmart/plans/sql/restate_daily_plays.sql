WITH plays AS (
    SELECT * EXCLUDE (log_date), min(log_date) AS first_log, max(log_date) AS last_log
    FROM staging_events
    WHERE page = 'NextSong' AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    ts::DATE AS day,
    count(*) AS plays,
    count(DISTINCT userid) AS listeners,
    count(*) FILTER (first_log < '2025-03-01') AS plays_before,
    max(last_log) >= '2025-03-01' AS touched
FROM plays
GROUP BY day
