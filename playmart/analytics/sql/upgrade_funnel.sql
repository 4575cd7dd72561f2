WITH events AS (SELECT * FROM staging_events WHERE userid IS NOT NULL AND ts IS NOT NULL),
entered AS (
    SELECT userid AS id, min(ts) AS t1
    FROM events
    WHERE page = 'NextSong' AND level = 'free'
    GROUP BY userid
),
viewed AS (
    SELECT *, (SELECT min(ts) FROM events WHERE userid = id AND ts >= t1 AND page = 'Upgrade') AS t2
    FROM entered
),
submitted AS (
    SELECT
        *,
        (SELECT min(ts) FROM events WHERE userid = id AND ts >= t2 AND page = 'SubmitUpgrade') AS t3
    FROM viewed
),
paid AS (
    SELECT
        *,
        (
            SELECT min(ts) FROM events
            WHERE userid = id AND ts >= t3 AND page = 'NextSong' AND level = 'paid'
        ) AS t4
    FROM submitted
)
SELECT
    date_trunc('month', t1)::DATE AS month, count(t1) AS free_listeners, count(t2) AS viewed,
    count(t3) AS submitted, count(t4) AS played_paid,
    median((epoch_us(t3) - epoch_us(t1)) / 3.6e9) AS median_hours
FROM paid
GROUP BY month
