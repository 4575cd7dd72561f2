WITH items AS (
    SELECT
        userid, sessionid, iteminsession::BIGINT AS item,
        lead(iteminsession) OVER (PARTITION BY userid, sessionid ORDER BY iteminsession) AS next
    FROM staging_events
    WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND iteminsession IS NOT NULL
)
SELECT
    userid AS user_id, sessionid AS session_id,
    (item + 1)::INTEGER AS first_missing, next - 1 AS last_missing
FROM items
WHERE next > item + 1
