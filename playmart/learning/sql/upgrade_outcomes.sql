-- The listeners who get an upgrade prediction, and whether they did upgrade.
SELECT
    userid AS user_id, max(ts) FILTER (ts < '2025-02-21') AS last_seen,
    count(*) FILTER (ts >= '2025-02-21' AND page = 'SubmitUpgrade') > 0 AS outcome
FROM staging_events
WHERE userid IS NOT NULL AND ts >= '2025-01-24' AND ts < '2025-03-21'
GROUP BY userid
HAVING count(*) FILTER (ts < '2025-02-21' AND level = 'free') > 0
    AND count(*) FILTER (ts < '2025-02-21' AND level = 'paid') = 0
