WITH events AS (
    SELECT *, log_date BETWEEN '2025-02-10' AND '2025-02-16' AS withdrawn FROM staging_events
),
kept AS (WITH staging_events AS (FROM events WHERE NOT withdrawn) FROM ${rows_from_events}),
taken AS (WITH staging_events AS (FROM events WHERE withdrawn) FROM ${rows_from_events}),
fates AS (
    SELECT table_name, content, rejected, bool_or(stays) AS stays, count(*) = 2 AS spared
    FROM (SELECT *, true AS stays FROM kept UNION ALL SELECT *, false FROM taken)
    GROUP BY ALL
)
SELECT
    table_name,
    count(*) FILTER (NOT rejected) AS rows_before,
    count(*) FILTER (NOT rejected AND NOT stays) AS rows_removed,
    count(*) FILTER (NOT rejected AND stays) AS rows_after,
    count(*) FILTER (NOT rejected AND spared) AS rows_spared,
    count(*) FILTER (rejected AND stays) AS quarantined
FROM unnest(['songplays', 'users', 'time']) AS t (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
UNION ALL
SELECT
    'staging_events', count(*), count(*) FILTER (withdrawn), count(*) FILTER (NOT withdrawn),
    NULL, NULL
FROM events
