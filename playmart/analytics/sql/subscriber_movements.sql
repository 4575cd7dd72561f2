WITH events AS (FROM staging_events WHERE userid IS NOT NULL AND ts IS NOT NULL),
days AS (SELECT DISTINCT ts::DATE AS day FROM events),
states AS (
    SELECT
        day, userid,
        CASE
            WHEN bool_or(page = 'CloseAccount') THEN 'closed'
            WHEN count(level) = 0 THEN 'unknown'
            WHEN (max((ts, level)) FILTER (level IS NOT NULL))[2] = 'paid' THEN 'paying'
            ELSE 'other'
        END AS state
    FROM days JOIN events ON ts::DATE <= day
    GROUP BY day, userid
),
steps AS (
    SELECT *, lag(state, 1, 'unknown') OVER (PARTITION BY userid ORDER BY day) AS earlier
    FROM states
)
SELECT
    day,
    count(*) FILTER (earlier = 'paying') AS opening,
    count(*) FILTER (earlier = 'unknown' AND state = 'paying') AS joined,
    count(*) FILTER (earlier = 'other' AND state = 'paying') AS upgraded,
    count(*) FILTER (earlier = 'paying' AND state = 'other') AS downgraded,
    count(*) FILTER (earlier = 'paying' AND state = 'closed') AS cancelled,
    count(*) FILTER (state = 'paying') AS closing
FROM steps
GROUP BY day
