WITH repaired_events AS (
    SELECT * FROM staging_events WHERE ts IS NOT NULL AND (userid || level || sessionid) IS NOT NULL
),
repaired_songs AS (SELECT * FROM staging_songs WHERE (song_id || artist_id) IS NOT NULL),
runs AS (
    SELECT 1 AS run, * FROM ${etl_staging_to_star}
    UNION ALL
    (
        WITH staging_events AS (FROM repaired_events), staging_songs AS (FROM repaired_songs)
        SELECT 2, * FROM ${etl_staging_to_star}
    )
),
placed AS (
    SELECT *, list_position(['songplays', 'users', 'songs', 'artists', 'time'], table_name) AS place
    FROM runs
),
stopped AS (SELECT *, min(place) FILTER (rejected > 0) OVER (PARTITION BY run) AS stop FROM placed)
SELECT
    run,
    table_name,
    CASE WHEN place > stop THEN 'skipped' WHEN place = stop THEN 'failed' ELSE 'loaded' END
        AS status,
    row_count + rejected AS candidates,
    rejected AS violations,
    if(status = 'loaded', row_count, 0) AS stored_rows
FROM stopped
