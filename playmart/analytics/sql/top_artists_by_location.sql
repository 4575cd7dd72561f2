WITH heard AS (
    SELECT DISTINCT location, artist, userid
    FROM staging_events
    WHERE page = 'NextSong' AND (location || artist || userid) IS NOT NULL
),
audiences AS (SELECT artist, count(DISTINCT userid) AS audience FROM heard GROUP BY artist)
SELECT
    location,
    (row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist))::INTEGER AS position,
    artist,
    count(*) AS listeners,
    100 * count(*) / audience AS local_pct
FROM heard
JOIN audiences USING (artist)
GROUP BY location, artist, audience
QUALIFY position <= 5
