WITH transitions AS (
    SELECT artist, song, next_artist, next_song, count(*) AS times
    FROM ${ordered_plays}
    WHERE artist != next_artist OR song != next_song
    GROUP BY ALL
)
SELECT
    artist, song,
    (row_number() OVER (PARTITION BY artist, song ORDER BY times DESC, next_artist, next_song))
        ::INTEGER AS position,
    next_artist, next_song, times,
    times / sum(times) OVER (PARTITION BY artist, song) AS probability
FROM transitions
QUALIFY position <= 3
