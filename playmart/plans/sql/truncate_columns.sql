SELECT *, ${fitted_text} AS cleaned
FROM (
    SELECT file_path, line_no, doc ->> 'song' AS value
    FROM ${log_line_values}
    WHERE doc IS NOT NULL
)
