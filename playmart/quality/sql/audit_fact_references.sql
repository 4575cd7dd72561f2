WITH facts AS ${facts},
uses AS (
    SELECT
        unnest(['users', 'songs', 'artists', 'time']) AS dimension,
        unnest([user_id, song_id, artist_id, start_time::VARCHAR]) AS key
    FROM facts
),
held AS (
    SELECT 'users' AS dimension, user_id AS key, count(*) AS n FROM ${build_users} GROUP BY ALL
    UNION ALL SELECT 'songs', song_id, count(*) FROM ${build_songs} GROUP BY ALL
    UNION ALL SELECT 'artists', artist_id, count(*) FROM ${build_artists} GROUP BY ALL
    UNION ALL SELECT 'time', start_time::VARCHAR, count(*) FROM ${build_time} GROUP BY ALL
)
SELECT
    d.dimension,
    count(uses.key) AS facts,
    count(uses.key) FILTER (n IS NULL) AS orphan_facts,
    count(DISTINCT uses.key) FILTER (n IS NULL) AS orphan_keys,
    count(*) FILTER (n > 1) AS multiplied_facts,
    coalesce(sum(n), 0)::BIGINT AS joined_rows
FROM unnest(['users', 'songs', 'artists', 'time']) AS d (dimension)
LEFT JOIN uses ON uses.dimension = d.dimension
LEFT JOIN held ON held.dimension = uses.dimension AND held.key = uses.key
GROUP BY d.dimension
