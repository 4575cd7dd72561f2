-- Each non-blank log line with its parsed document and the reason, if any, to refuse it.
WITH documents AS (
    SELECT
        file_path, line_no, line AS raw,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END::JSON AS doc
    FROM log_lines
    WHERE NOT regexp_full_match(line, '[[:space:]]*')
),
numbers AS (
    SELECT
        *,
        nullif(trim(doc ->> 'itemInSession', e' \t\n\r\f' || chr(11)), '') AS item_text,
        nullif(trim(doc ->> 'length', e' \t\n\r\f' || chr(11)), '') AS length_text,
        nullif(trim(doc ->> 'ts', e' \t\n\r\f' || chr(11)), '') AS ts_text
    FROM documents
),
typed AS (
    SELECT
        *,
        try_cast(regexp_extract(item_text, '^[+-]?\d+$') AS INTEGER) AS iteminsession,
        try_cast(length_text AS DECIMAL(18, 0)) AS length,
        try(epoch_ms(regexp_extract(ts_text, '^[+-]?\d+$')::BIGINT)) AS ts
    FROM numbers
)
SELECT
    *,
    CASE
        WHEN item_text IS NOT NULL AND iteminsession IS NULL THEN 'itemInSession'
        WHEN length_text IS NOT NULL AND length IS NULL THEN 'length'
        WHEN ts_text IS NOT NULL AND ts IS NULL THEN 'ts'
    END AS bad_key,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN bad_key IS NOT NULL THEN 'bad_value' END AS reason
FROM typed
