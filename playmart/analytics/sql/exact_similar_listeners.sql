WITH heard AS (
    SELECT userid, artist, count(*) OVER (PARTITION BY userid) AS size
    FROM staging_events
    WHERE page = 'NextSong' AND userid IS NOT NULL AND artist IS NOT NULL
    GROUP BY userid, artist
    QUALIFY size >= 10
)
SELECT
    a.userid AS user_a, b.userid AS user_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM heard AS a
JOIN heard AS b USING (artist)
WHERE a.userid < b.userid
GROUP BY a.userid, b.userid, a.size, b.size
HAVING similarity >= 0.5
