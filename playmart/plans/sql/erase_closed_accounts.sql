WITH stored AS (
    SELECT 'staging_events' AS table_name, userid AS id FROM staging_events
    UNION ALL SELECT 'songplays', user_id FROM ${facts}
    UNION ALL SELECT 'users', user_id FROM ${build_users}
),
closed AS (SELECT DISTINCT userid FROM staging_events WHERE page = 'CloseAccount')
SELECT
    t.table_name,
    count(stored.table_name) AS rows_before,
    count(userid) AS rows_deleted,
    count(DISTINCT userid) AS accounts_deleted,
    rows_before - rows_deleted AS rows_after
FROM unnest(['staging_events', 'songplays', 'users']) AS t (table_name)
LEFT JOIN stored ON stored.table_name = t.table_name
LEFT JOIN closed ON userid = id
GROUP BY t.table_name
