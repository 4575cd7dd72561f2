WITH plays AS (
    SELECT
        * EXCLUDE (log_date),
        bool_or(log_date - ts::DATE <= 2) AS counted,
        count(*) FILTER (log_date - ts::DATE > 2) AS late_rows
    FROM staging_events
    WHERE page = 'NextSong' AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
)
SELECT
    date_trunc('hour', ts) AS hour_start, level, count(*) FILTER (counted) AS plays,
    sum(late_rows)::BIGINT AS too_late_rows
FROM plays
GROUP BY hour_start, level
