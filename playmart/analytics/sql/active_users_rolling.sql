WITH active AS (SELECT *, min(day) OVER (PARTITION BY userid) AS first_day FROM ${active_days})
SELECT
    d.day,
    count(DISTINCT userid) FILTER (a.day = d.day) AS users_1d,
    count(DISTINCT userid) FILTER (a.day > d.day - 7) AS users_7d,
    count(DISTINCT userid) AS users_28d,
    count(DISTINCT userid) FILTER (first_day = d.day) AS new_users
FROM (SELECT DISTINCT day FROM active) AS d
JOIN active AS a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
