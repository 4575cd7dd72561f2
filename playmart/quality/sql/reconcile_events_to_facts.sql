WITH judged AS (
    SELECT
        log_date,
        (artist || song || length) IS NOT NULL AS has_track,
        (ts || userid || level || sessionid) IS NOT NULL AS is_complete,
        (
            SELECT bool_or((song_id || artist_id) IS NOT NULL) FROM staging_songs
            WHERE title = song AND artist_name = artist AND round(duration) = length
        ) AS song_is_complete
    FROM staging_events
)
SELECT
    log_date,
    count(*) AS staged_rows,
    count(*) FILTER (NOT has_track) AS no_track,
    count(*) FILTER (has_track AND song_is_complete IS NULL) AS unmatched,
    count(song_is_complete) FILTER (NOT is_complete) AS incomplete_event,
    count(*) FILTER (is_complete AND NOT song_is_complete) AS incomplete_song,
    count(*) FILTER (is_complete AND song_is_complete) AS in_facts
FROM judged
GROUP BY log_date
