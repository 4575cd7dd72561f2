SELECT
    file_path, count(*) - count(reason) AS loaded_rows, count(reason) AS bad_lines,
    min(ts) FILTER (reason IS NULL) AS first_ts, max(ts) FILTER (reason IS NULL) AS last_ts
FROM ${log_line_values}
GROUP BY file_path
