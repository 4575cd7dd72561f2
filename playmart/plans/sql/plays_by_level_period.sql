WITH periods AS ${user_level_history},
plays AS (SELECT * FROM ${distinct_rows} WHERE page = 'NextSong')
SELECT p.*, count(ts) AS plays, count(ts) - count(e.level) AS plays_without_level
FROM periods AS p
LEFT JOIN plays AS e
    ON userid = user_id AND ts >= valid_from AND (ts < valid_to OR valid_to IS NULL)
GROUP BY ALL
