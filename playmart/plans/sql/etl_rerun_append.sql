SELECT
    run,
    table_name,
    row_count * if(run = 2, 2, 1) AS row_count,
    distinct_keys * if(run = 2 AND table_name = 'songplays', 2, 1) AS distinct_keys
FROM (SELECT *, unnest([1, 2, 3]) AS run FROM ${etl_staging_to_star})
