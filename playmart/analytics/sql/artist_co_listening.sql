WITH heard AS ${session_artists},
pairs AS (
    SELECT
        a.artist, b.artist AS other_artist, count(*) AS shared,
        count(*) / (a.support + b.support - count(*)) AS similarity
    FROM heard AS a
    JOIN heard AS b USING (userid, sessionid)
    WHERE a.artist != b.artist
    GROUP BY a.artist, b.artist, a.support, b.support
    HAVING count(*) >= 2
)
SELECT
    artist,
    (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, other_artist))::INTEGER
        AS position,
    other_artist, shared, similarity
FROM pairs
QUALIFY position <= 10
