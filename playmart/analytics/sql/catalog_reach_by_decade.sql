WITH decades AS (
    SELECT song_id, (coalesce(min(year) FILTER (year > 0), 0) // 10 * 10)::INTEGER AS decade
    FROM staging_songs
    WHERE song_id IS NOT NULL
    GROUP BY song_id
)
SELECT
    decade, count(DISTINCT d.song_id) AS songs, count(DISTINCT f.song_id) AS played_songs,
    count(f.song_id) AS plays, 100 * played_songs / songs AS played_pct
FROM decades AS d
LEFT JOIN ${facts} AS f ON f.song_id = d.song_id
GROUP BY decade
