SELECT
    period, date_trunc(period, day)::DATE AS period_start, count(DISTINCT day)::INTEGER AS days,
    count(DISTINCT userid) AS listeners
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM ${active_days})
GROUP BY period, period_start
