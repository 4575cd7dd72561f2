-- The lines of both deliveries, with the number of the delivery in place of that of the line.
WITH log_lines AS (
    SELECT file_path, line, 1 AS line_no FROM main.log_lines
    UNION ALL
    SELECT file_path, line, 2
    FROM (
        SELECT file_path, line FROM late_log_lines
        EXCEPT ALL
        SELECT file_path, line FROM main.log_lines
    )
)
SELECT
    file_path,
    count(*) FILTER (line_no = 1 AND reason IS NULL) AS rows_before,
    count(*) FILTER (line_no = 2 AND reason IS NULL) AS rows_added,
    count(reason) FILTER (line_no = 2) AS bad_records,
    count(*) - count(reason) AS rows_after
FROM ${log_line_values}
GROUP BY file_path
