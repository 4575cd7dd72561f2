WITH marked AS (
    SELECT
        *,
        coalesce(ts > lag(ts) OVER (PARTITION BY userid ORDER BY ts) + INTERVAL 30 MINUTES, true)
            AS opens
    FROM ${distinct_rows}
    WHERE userid IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY ts))::INTEGER AS visit_no
    FROM marked
)
SELECT
    userid AS user_id, visit_no, min(ts) AS started, max(ts) AS ended, count(*) AS events,
    count(DISTINCT sessionid) AS app_sessions
FROM numbered
GROUP BY userid, visit_no
