SELECT a.name, u.level, count(*) AS plays
FROM ${facts} AS f
JOIN ${build_users} AS u USING (user_id)
JOIN ${build_artists} AS a USING (artist_id)
GROUP BY ALL
