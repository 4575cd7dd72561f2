SELECT
    regexp_extract(f.file_path, '^song_data/([A-Z]/[A-Z]/[A-Z])/', 1) AS prefix,
    if(count(reason) > 0, 'failed', 'loaded') AS status,
    if(prefix <= 'A/D/V', 1, 2) AS run,
    count(*) AS files,
    count(reason) AS bad_files,
    if(count(reason) > 0, 0, count(v.file_path)) AS loaded_rows
FROM song_files AS f
LEFT JOIN ${song_file_values} AS v ON f.file_path = v.file_path
WHERE prefix != ''
GROUP BY prefix
