SELECT
    'period=' || (year(start_time) * 100 + month(start_time)) AS folder,
    count(DISTINCT batch) AS writes_before, 1::BIGINT AS writes_after, count(*) AS row_count
FROM ${facts_by_batch}
GROUP BY folder
