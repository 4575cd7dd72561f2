WITH plays AS (
    SELECT * FROM ${distinct_rows} WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
),
runs AS (
    SELECT userid, day - (row_number() OVER (PARTITION BY userid ORDER BY day))::INTEGER AS run
    FROM ${active_days}
),
streaks AS (SELECT userid, count(*) AS days FROM runs GROUP BY userid, run),
tastes AS (SELECT userid, artist, count(*) AS n FROM plays WHERE artist IS NOT NULL GROUP BY ALL)
SELECT
    p.userid AS user_id,
    count(*) AS plays,
    count(*) FILTER (level = 'paid') AS paid_plays,
    count(DISTINCT artist) AS artists,
    count(DISTINCT ts::DATE)::INTEGER AS active_days,
    (SELECT max(days)::INTEGER FROM streaks AS s WHERE s.userid = p.userid) AS longest_streak,
    (SELECT first(t.artist ORDER BY n DESC, t.artist) FROM tastes AS t WHERE t.userid = p.userid)
        AS top_artist
FROM plays AS p
GROUP BY p.userid
