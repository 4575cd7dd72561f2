WITH keys AS (
    SELECT
        artist_name, title, round(duration)::BIGINT AS seconds,
        list_sort(list(DISTINCT song_id)) AS song_ids
    FROM staging_songs
    WHERE (song_id || title || artist_name) IS NOT NULL AND abs(duration) < 1e18
    GROUP BY ALL
    HAVING count(DISTINCT song_id) > 1
)
SELECT artist_name, title, seconds, song_ids, count(page) AS plays
FROM keys
LEFT JOIN ${distinct_rows}
    ON page = 'NextSong' AND artist = artist_name AND song = title AND length = seconds
GROUP BY ALL
