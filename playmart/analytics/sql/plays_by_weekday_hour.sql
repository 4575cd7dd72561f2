SELECT
    level, dayofweek(start_time)::INTEGER AS weekday, hour,
    count(*) AS plays, count(DISTINCT user_id) AS listeners,
    100 * plays / sum(plays) OVER (PARTITION BY level) AS pct
FROM ${join_fact_to_time}
GROUP BY level, dayofweek(start_time), hour
