WITH rejects AS (
    SELECT 'songplays' AS table_name, to_json(r) AS fields
    FROM (SELECT * EXCLUDE (location, user_agent) FROM ${songplay_candidates} WHERE rejected) AS r
    UNION ALL SELECT 'users', to_json(r) FROM ${user_candidates} AS r WHERE rejected
    UNION ALL
    SELECT 'songs', to_json(r)
    FROM (SELECT * REPLACE (duration::VARCHAR AS duration) FROM ${song_candidates}) AS r
    WHERE rejected
    UNION ALL SELECT 'artists', json_object('name', name) FROM ${artist_candidates} WHERE rejected
    UNION ALL SELECT 'time', to_json(r) FROM ${time_candidates} AS r WHERE rejected
)
SELECT
    table_name,
    array_to_string(['no ' || k FOR k IN json_keys(fields) IF (fields ->> k) IS NULL], ', ')
        AS cause,
    count(*) AS row_count
FROM rejects
GROUP BY ALL
