WITH weeks AS (SELECT DISTINCT userid, date_trunc('week', day)::DATE AS week FROM ${active_days}),
members AS (SELECT userid, min(week) AS cohort_week FROM weeks GROUP BY userid),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY cohort_week)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users,
    count(*) AS active_users, 100 * count(*) / cohort_users AS pct
FROM weeks
JOIN members USING (userid)
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
