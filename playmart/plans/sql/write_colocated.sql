SELECT
    user_id, u.level, count(*) AS pairs, count(DISTINCT song_id) AS songs,
    max(start_time) AS last_play
FROM ${facts} AS f
JOIN ${build_users} AS u USING (user_id)
GROUP BY ALL
