-- Each non-blank song file with its parsed document and the reason, if any, to refuse it.
WITH documents AS (
    SELECT
        file_path, body AS raw,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END::JSON AS doc
    FROM song_files
    WHERE NOT regexp_full_match(body, '[[:space:]]*')
),
numbers AS (
    SELECT
        *,
        nullif(trim(doc ->> 'artist_latitude', e' \t\n\r\f' || chr(11)), '') AS latitude_text,
        nullif(trim(doc ->> 'artist_longitude', e' \t\n\r\f' || chr(11)), '') AS longitude_text,
        nullif(trim(doc ->> 'duration', e' \t\n\r\f' || chr(11)), '') AS duration_text,
        nullif(trim(doc ->> 'year', e' \t\n\r\f' || chr(11)), '') AS year_text
    FROM documents
),
typed AS (
    SELECT
        *,
        try_cast(latitude_text AS DECIMAL(18, 0)) AS artist_latitude,
        try_cast(longitude_text AS DECIMAL(18, 0)) AS artist_longitude,
        CASE WHEN isfinite(try_cast(duration_text AS DOUBLE)) THEN duration_text::DOUBLE END
            AS duration,
        try_cast(regexp_extract(year_text, '^[+-]?\d+$') AS SMALLINT) AS year
    FROM numbers
)
SELECT
    *,
    CASE
        WHEN latitude_text IS NOT NULL AND artist_latitude IS NULL THEN 'artist_latitude'
        WHEN longitude_text IS NOT NULL AND artist_longitude IS NULL THEN 'artist_longitude'
        WHEN duration_text IS NOT NULL AND duration IS NULL THEN 'duration'
        WHEN year_text IS NOT NULL AND year IS NULL THEN 'year'
    END AS bad_key,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN bad_key IS NOT NULL THEN 'bad_value' END AS reason
FROM typed
