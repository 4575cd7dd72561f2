WITH tracks AS (
    SELECT DISTINCT artist, song, length
    FROM staging_events
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL
)
SELECT artist, song, length, song_id, abs(duration - length) AS seconds_off
FROM tracks
LEFT JOIN staging_songs
    ON song_id IS NOT NULL
    AND trim(regexp_replace(lower(artist), '[[:space:]]+', ' ', 'g'), ' ')
        = trim(regexp_replace(lower(artist_name), '[[:space:]]+', ' ', 'g'), ' ')
    AND trim(regexp_replace(lower(song), '[[:space:]]+', ' ', 'g'), ' ')
        = trim(regexp_replace(lower(title), '[[:space:]]+', ' ', 'g'), ' ')
    AND abs(duration - length) <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song, length ORDER BY seconds_off, song_id) = 1
