WITH everything AS ${session_artists},
heard AS (
    SELECT *, support / n AS share
    FROM (SELECT *, count(DISTINCT (userid, sessionid)) OVER () AS n FROM everything)
),
sets AS (
    SELECT
        a.artist AS artist_1, b.artist AS artist_2, NULL AS artist_3, a.n,
        a.share * b.share AS chance
    FROM heard AS a
    JOIN heard AS b USING (userid, sessionid)
    WHERE a.artist < b.artist
    UNION ALL
    SELECT a.artist, b.artist, c.artist, a.n, a.share * b.share * c.share
    FROM heard AS a
    JOIN heard AS b USING (userid, sessionid)
    JOIN heard AS c USING (userid, sessionid)
    WHERE a.artist < b.artist AND b.artist < c.artist
)
SELECT artist_1, artist_2, artist_3, count(*) AS sessions, count(*) / n / chance AS lift
FROM sets
GROUP BY artist_1, artist_2, artist_3, n, chance
HAVING count(*) >= 2 AND count(*) * 1000 >= n
