SELECT *, count(*) OVER (PARTITION BY song_id) AS variants
FROM ${build_songs}
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
