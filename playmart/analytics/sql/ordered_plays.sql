-- The distinct plays of each session, each with the one that follows it.
SELECT
    *, lead(ts) OVER session AS next_ts, lead(artist) OVER session AS next_artist,
    lead(song) OVER session AS next_song
FROM (
    SELECT DISTINCT userid, sessionid, ts, artist, song
    FROM staging_events
    WHERE page = 'NextSong'
        AND ts IS NOT NULL
        AND (userid || sessionid || artist || song) IS NOT NULL
)
WINDOW session AS (PARTITION BY userid, sessionid ORDER BY ts, artist, song)
