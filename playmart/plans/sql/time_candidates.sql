SELECT *, week AS weekday, start_time IS NULL AS rejected
FROM (SELECT * EXCLUDE (weekday) FROM ${project_lateral_alias})
