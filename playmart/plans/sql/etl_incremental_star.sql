WITH all_events AS (SELECT * FROM staging_events UNION ALL SELECT * FROM ${load_event_logs}),
all_songs AS (SELECT * FROM staging_songs UNION ALL SELECT * FROM ${load_song_files})
SELECT *
FROM (
    WITH staging_events AS (FROM all_events), staging_songs AS (FROM all_songs)
    SELECT * FROM ${etl_staging_to_star}
)
