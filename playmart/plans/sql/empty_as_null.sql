SELECT file_path, line_no, doc ->> 'userId' AS value, nullif(value, '') AS cleaned
FROM ${log_line_values}
WHERE doc IS NOT NULL
