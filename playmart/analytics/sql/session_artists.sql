-- The artists of each session, each with the number of sessions that played them.
SELECT *, count(*) OVER (PARTITION BY artist) AS support
FROM (
    SELECT DISTINCT userid, sessionid, artist
    FROM staging_events
    WHERE page = 'NextSong' AND (userid || sessionid || artist) IS NOT NULL
)
