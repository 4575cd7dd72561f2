WITH cells AS (
    SELECT 'staging_events' AS table_name, *
    FROM (SELECT columns(*)::VARCHAR FROM staging_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
    UNION ALL BY NAME
    SELECT 'staging_songs' AS table_name, *
    FROM (
        SELECT columns(*)::VARCHAR
        FROM (SELECT * REPLACE (if(duration = 0, 0, duration) AS duration) FROM staging_songs)
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(*)))
),
counts AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_values,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    (max(strlen(value)) FILTER (data_type = 'string'))::INTEGER AS max_bytes
FROM ${warehouse_columns}
LEFT JOIN counts USING (table_name, column_name)
WHERE table_name LIKE 'staging%'
GROUP BY table_name, column_name
