SELECT page, level, count(*) AS events FROM staging_events GROUP BY ALL
