WITH plays AS (
    SELECT ts, epoch_us(ts)::HUGEINT AS starts, epoch_us(ts) + length::HUGEINT * 1000000 AS ends
    FROM ${distinct_rows}
    WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0
),
changes AS (
    SELECT ts, starts AS moment, 1 AS change FROM plays
    UNION ALL
    SELECT NULL, ends, -1 FROM plays
),
loads AS (SELECT ts, (sum(change) OVER (ORDER BY moment))::BIGINT AS running FROM changes)
SELECT
    ts::DATE AS day, count(*) AS plays, max(running) AS peak,
    first(ts ORDER BY running DESC, ts) AS peak_at
FROM loads
WHERE ts IS NOT NULL
GROUP BY day
