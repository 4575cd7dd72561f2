WITH catalog AS (SELECT * FROM staging_songs WHERE song_id IS NOT NULL),
plays AS (
    SELECT
        *,
        (
            SELECT count(DISTINCT song_id) FROM catalog
            WHERE artist_name = artist AND title = song AND round(duration) = length
        ) AS songs
    FROM ${distinct_rows}
    WHERE page = 'NextSong' AND ts IS NOT NULL
),
outcomes AS (
    SELECT
        ts::DATE AS day,
        CASE
            WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'incomplete'
            WHEN songs > 1 THEN 'ambiguous'
            WHEN songs = 1 THEN 'matched'
            WHEN EXISTS (FROM catalog WHERE artist_name = artist AND title = song)
                THEN 'length_differs'
            WHEN EXISTS (FROM catalog WHERE artist_name = artist) THEN 'unknown_title'
            ELSE 'unknown_artist'
        END AS outcome
    FROM plays
)
SELECT day, outcome, count(*) AS plays, 100 * plays / sum(plays) OVER (PARTITION BY day) AS pct
FROM outcomes
GROUP BY day, outcome
