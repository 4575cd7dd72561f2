-- Each non-blank song file in column types, whether or not a load takes it.
WITH cleaned AS (
    SELECT
        *,
        list_transform(
            doc ->> [
                'num_songs', 'artist_id', 'artist_location', 'artist_name', 'song_id', 'title'
            ],
            lambda value: ${cleaned_text}
        ) AS t
    FROM ${song_file_values}
)
SELECT
    file_path, t[1] AS num_songs, t[2] AS artist_id, artist_latitude, artist_longitude,
    t[3] AS artist_location, t[4] AS artist_name, t[5] AS song_id, t[6] AS title, duration, year,
    bad_key, reason
FROM cleaned
