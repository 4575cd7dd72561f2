WITH catalog AS (SELECT * FROM staging_songs WHERE (song_id || title || artist_name) IS NOT NULL),
unknown AS (
    SELECT artist, song FROM staging_events WHERE page = 'NextSong' AND (artist || song) IS NOT NULL
    EXCEPT
    SELECT artist_name, title FROM catalog
),
pairs AS (
    SELECT artist, song, song_id, title, list_distinct(string_split(song || title, '')) AS alphabet
    FROM unknown
    JOIN catalog ON artist = artist_name
),
-- DuckDB counts edits in bytes, so each character of a pair is respelled as one byte.
respelled AS (
    SELECT *, array_to_string(alphabet, '') AS wide,
        array_to_string(list_transform(range(len(alphabet)), lambda i: chr(i::INTEGER + 1)), '')
            AS narrow
    FROM pairs
)
SELECT
    artist, song, song_id, title,
    levenshtein(translate(song, wide, narrow), translate(title, wide, narrow))::INTEGER AS edits
FROM respelled
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY edits, song_id, title) = 1
