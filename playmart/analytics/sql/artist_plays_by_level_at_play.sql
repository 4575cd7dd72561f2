SELECT
    artist_name, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
    100 * plays / sum(plays) OVER (PARTITION BY artist_name) AS pct
FROM ${facts}
JOIN (SELECT DISTINCT artist_id, artist_name FROM staging_songs) USING (artist_id)
WHERE artist_name IS NOT NULL
GROUP BY artist_name, level
