SELECT
    regexp_extract(file_path, '^song_data/([A-Z]/[A-Z]/[A-Z])/', 1) AS prefix,
    * EXCLUDE (file_path, bad_key, reason)
FROM ${typed_songs}
WHERE reason IS NULL AND prefix BETWEEN 'A/A/A' AND 'A/D/V'
