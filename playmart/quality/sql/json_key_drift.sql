WITH known AS (
    SELECT * FROM ${text_keys}
    UNION ALL SELECT 'log_lines', unnest(['itemInSession', 'length', 'ts'])
    UNION ALL
    SELECT 'song_files', unnest(['artist_latitude', 'artist_longitude', 'duration', 'year'])
),
found AS (
    SELECT source, file_path, unnest(list_distinct(json_keys(doc))) AS json_key
    FROM ${raw_objects}
)
SELECT
    found.source, found.json_key, known.json_key IS NOT NULL AS mapped, count(*) AS records,
    count(DISTINCT file_path) AS files, min(file_path) AS first_file
FROM found
LEFT JOIN known ON known.source = found.source AND known.json_key = found.json_key
GROUP BY ALL
