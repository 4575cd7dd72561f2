SELECT page, count(song) AS with_song FROM staging_events GROUP BY ALL
