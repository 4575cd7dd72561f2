SELECT *, if(table_name = 'staging_events', (SELECT count(*) FROM staging_events), 0) AS row_count
FROM ${warehouse_columns}
