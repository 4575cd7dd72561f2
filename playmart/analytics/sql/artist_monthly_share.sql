WITH plays AS (
    SELECT *, row_number() OVER () AS play
    FROM ${distinct_rows}
    WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0
),
matches AS (
    SELECT DISTINCT play, date_trunc('month', ts)::DATE AS month, length, artist_id
    FROM plays
    JOIN staging_songs ON song = title AND artist = artist_name AND length = round(duration)
    WHERE artist_id IS NOT NULL
),
credits AS (SELECT *, length::DOUBLE / count(*) OVER (PARTITION BY play) AS credit FROM matches)
SELECT
    month, artist_id, count(*) AS plays, sum(credit) AS seconds,
    100 * sum(credit) / sum(sum(credit)) OVER (PARTITION BY month) AS pct
FROM credits
GROUP BY month, artist_id
