WITH cells AS (
    SELECT
        'users' AS table_name, user_id AS key_value,
        unnest(['first_name', 'last_name', 'gender', 'level']) AS column_name,
        unnest([first_name, last_name, gender, level]) AS value
    FROM ${build_users}
    UNION ALL
    SELECT
        'songs', song_id, unnest(['title', 'artist_id', 'year', 'duration']),
        unnest([title, artist_id, year, duration::VARCHAR])
    FROM ${build_songs}
    UNION ALL
    SELECT
        'artists', artist_id, unnest(['name', 'location', 'latitude', 'longitude']),
        unnest([name, location, latitude, longitude::VARCHAR])
    FROM ${build_artists}
),
spread AS (
    SELECT table_name, key_value, column_name, count(*) AS row_count, count(DISTINCT [value]) AS n
    FROM cells
    GROUP BY ALL
)
SELECT
    table_name, key_value, row_count,
    string_agg(column_name, ',' ORDER BY column_name) AS differing
FROM spread
WHERE n > 1
GROUP BY ALL
