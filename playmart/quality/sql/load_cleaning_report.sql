WITH found AS (
    SELECT
        source, json_key, doc, doc ->> json_key AS value,
        regexp_full_match(value, '[[:space:]]*') AS is_blank
    FROM ${text_keys}
    LEFT JOIN ${raw_objects} USING (source)
)
SELECT
    source,
    json_key,
    count(doc) AS records,
    count(doc) - count(value) AS missing,
    count(*) FILTER (is_blank) AS blank,
    count(*) FILTER (NOT is_blank AND strlen(value) > 256) AS truncated,
    count(*) FILTER (NOT is_blank AND strlen(value) <= 256) AS unchanged
FROM found
GROUP BY source, json_key
