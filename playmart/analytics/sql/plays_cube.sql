SELECT
    grouping(month, level, gender)::INTEGER AS rolled_up, month, level, gender,
    count(*) AS plays, count(DISTINCT userid) AS listeners
FROM (SELECT *, date_trunc('month', ts)::DATE AS month FROM ${distinct_rows})
WHERE page = 'NextSong'
GROUP BY CUBE (month, level, gender)
HAVING count(*) > 0
