WITH users AS ${build_users}
SELECT gender, 100 * count(*) / (SELECT count(*) FROM users) AS pct FROM users GROUP BY gender
