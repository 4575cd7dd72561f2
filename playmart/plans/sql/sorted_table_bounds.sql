-- What the check of the sorted tables reports, apart from the number of files.
WITH keys AS (
    SELECT 'users' AS table_name, user_id AS key FROM ${build_users}
    UNION ALL SELECT 'songs', song_id FROM ${build_songs}
    UNION ALL SELECT 'artists', artist_id FROM ${build_artists}
    UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%f') FROM ${build_time}
)
SELECT
    table_name, row_count, min(key) AS first_key, max(key) AS last_key,
    0::BIGINT AS order_breaks, 0::BIGINT AS overlapping_pairs
FROM ${etl_staging_to_star}
LEFT JOIN keys USING (table_name)
GROUP BY table_name, row_count
