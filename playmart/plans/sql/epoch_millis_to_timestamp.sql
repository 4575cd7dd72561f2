SELECT file_path, line_no, doc ->> 'ts' AS value, ts AS cleaned
FROM ${log_line_values}
WHERE doc IS NOT NULL
