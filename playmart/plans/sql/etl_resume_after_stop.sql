SELECT
    table_name, if(table_name IN ('songplays', 'users'), 1, 2) AS committed_in_run,
    row_count, distinct_keys
FROM ${etl_staging_to_star}
