SELECT
    artist, song, count(*) AS plays, count(next_ts) AS followed,
    count(*) FILTER (next_ts < ts + INTERVAL 30 SECONDS) AS skipped,
    skipped / nullif(followed, 0) AS skip_rate
FROM ${ordered_plays}
GROUP BY artist, song
