WITH candidates AS (
    SELECT 'songplays' AS table_name, (row_number() OVER ())::VARCHAR AS key, rejected
    FROM ${songplay_candidates}
    UNION ALL SELECT 'users', user_id, rejected FROM ${user_candidates}
    UNION ALL SELECT 'songs', song_id, rejected FROM ${song_candidates}
    UNION ALL SELECT 'artists', artist_id, rejected FROM ${artist_candidates}
    UNION ALL SELECT 'time', start_time::VARCHAR, rejected FROM ${time_candidates}
)
SELECT
    table_name,
    count(*) FILTER (NOT rejected) AS row_count,
    count(*) FILTER (rejected) AS rejected,
    count(DISTINCT key) FILTER (NOT rejected) AS distinct_keys
FROM unnest(['songplays', 'users', 'songs', 'artists', 'time']) AS t (table_name)
LEFT JOIN candidates USING (table_name)
GROUP BY table_name
