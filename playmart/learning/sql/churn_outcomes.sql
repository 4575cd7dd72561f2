-- The listeners who get a churn prediction, and whether they did churn.
SELECT
    userid AS user_id, max(ts) FILTER (ts < '2025-02-21') AS last_play,
    max(ts) < '2025-02-21' AS outcome
FROM staging_events
WHERE page = 'NextSong' AND userid IS NOT NULL AND ts >= '2025-01-24' AND ts < '2025-03-21'
GROUP BY userid
HAVING last_play IS NOT NULL
