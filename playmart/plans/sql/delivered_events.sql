SELECT
    *,
    CASE WHEN log_date < '2025-02-01' THEN 1 WHEN log_date < '2025-03-01' THEN 2 ELSE 3 END AS batch
FROM staging_events
