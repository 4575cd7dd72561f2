WITH users AS ${build_users}
SELECT level, 100 * count(*) / (SELECT count(*) FROM users) AS pct FROM users GROUP BY level
