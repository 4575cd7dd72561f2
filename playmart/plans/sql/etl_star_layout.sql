WITH earlier AS (FROM staging_events WHERE log_date < '2025-03-01'),
closed AS (SELECT userid FROM staging_events WHERE page = 'CloseAccount'),
everything AS (FROM ${star_keys}),
stored AS (
    SELECT 1 AS run, * FROM (WITH staging_events AS (FROM earlier) FROM ${star_keys})
    UNION ALL SELECT 2, * FROM everything
    UNION ALL SELECT 3, * FROM everything ANTI JOIN closed ON userid = user_id
),
pairs AS (
    SELECT run, count_if(table_name = 'songplays') * count_if(table_name = 'users') AS pairs
    FROM stored
    GROUP BY run, user_id
)
SELECT
    r.run, t.table_name, count(key) AS row_count, count(DISTINCT key) AS distinct_keys,
    0::BIGINT AS order_breaks, 0::BIGINT AS overlapping_pairs, 0::BIGINT AS misplaced_rows,
    CASE t.table_name WHEN 'songplays' THEN (
        SELECT coalesce(sum(pairs), 0)::BIGINT FROM pairs WHERE pairs.run = r.run
    ) END AS joined_rows
FROM unnest([1, 2, 3]) AS r (run)
CROSS JOIN unnest(['songplays', 'users', 'songs', 'artists', 'time']) AS t (table_name)
LEFT JOIN stored ON stored.run = r.run AND stored.table_name = t.table_name
GROUP BY r.run, t.table_name
