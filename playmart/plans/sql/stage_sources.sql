SELECT *, rows_before + rows_added AS rows_after
FROM (
    SELECT
        'staging_events' AS table_name,
        (SELECT count(*) FROM staging_events) AS rows_before,
        count(*) - count(reason) AS rows_added,
        count(reason) AS bad_records
    FROM ${log_line_values}
    UNION ALL
    SELECT
        'staging_songs', (SELECT count(*) FROM staging_songs),
        count(*) - count(reason), count(reason)
    FROM ${song_file_values}
)
