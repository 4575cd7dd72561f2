WITH staging_events AS ${load_event_logs},
staging_songs AS ${load_song_files}
SELECT * FROM ${etl_staging_to_star}
UNION ALL
SELECT 'staging_events', count(*) - count(reason), count(reason), NULL FROM ${log_line_values}
UNION ALL
SELECT 'staging_songs', count(*) - count(reason), count(reason), NULL FROM ${song_file_values}
