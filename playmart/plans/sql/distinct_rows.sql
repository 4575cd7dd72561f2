SELECT DISTINCT * EXCLUDE (log_date) FROM staging_events
