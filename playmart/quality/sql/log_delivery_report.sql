WITH events AS (
    SELECT * EXCLUDE (log_date), min(log_date) AS log_date FROM staging_events GROUP BY ALL
),
days AS (SELECT log_date, count(*) AS delivered FROM staging_events GROUP BY log_date)
SELECT
    d.log_date,
    delivered,
    count(e.log_date) AS new_events,
    delivered - new_events AS repeats,
    count(*) FILTER (e.log_date > ts::DATE) AS late_events,
    count(e.log_date) - count(ts) AS undated_events,
    max(e.log_date - ts::DATE)::INTEGER AS max_delay_days
FROM days AS d
LEFT JOIN events AS e ON e.log_date = d.log_date
GROUP BY d.log_date, delivered
