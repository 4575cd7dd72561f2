SELECT 'log_lines' AS source, file_path, doc FROM ${log_line_values} WHERE doc IS NOT NULL
UNION ALL
SELECT 'song_files', file_path, doc FROM ${song_file_values} WHERE doc IS NOT NULL
