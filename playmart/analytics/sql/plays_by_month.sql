SELECT year, month, count(*) AS plays FROM ${join_fact_to_time} GROUP BY ALL
