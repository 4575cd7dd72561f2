SELECT page, 100 * count(*) / (SELECT count(*) FROM staging_events) AS pct
FROM staging_events
GROUP BY page
