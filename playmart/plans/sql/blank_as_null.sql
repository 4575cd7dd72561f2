SELECT
    file_path, line_no, doc ->> 'lastName' AS value,
    CASE WHEN NOT regexp_full_match(value, '[[:space:]]*') THEN value END AS cleaned
FROM ${log_line_values}
WHERE doc IS NOT NULL
