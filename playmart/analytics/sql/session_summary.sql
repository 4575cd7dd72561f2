SELECT
    userid AS user_id,
    sessionid AS session_id,
    min(ts) AS started,
    max(ts) AS ended,
    count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays,
    count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
    first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
    last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM ${distinct_rows}
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid, sessionid
