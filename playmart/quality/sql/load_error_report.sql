SELECT 'log_lines' AS source, file_path, line_no, reason, bad_key, raw
FROM ${log_line_values}
WHERE reason IS NOT NULL
UNION ALL
SELECT 'song_files', file_path, 1, reason, bad_key, raw
FROM ${song_file_values}
WHERE reason IS NOT NULL
