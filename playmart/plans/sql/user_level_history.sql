WITH moments AS (
    SELECT userid AS user_id, ts, max(level) AS level
    FROM staging_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM moments
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT
    user_id, (row_number() OVER account)::INTEGER AS version, level,
    ts AS valid_from, lead(ts) OVER account AS valid_to
FROM changes
WINDOW account AS (PARTITION BY user_id ORDER BY ts)
