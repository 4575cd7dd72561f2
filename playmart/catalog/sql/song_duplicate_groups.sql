WITH RECURSIVE songs AS (SELECT * FROM staging_songs WHERE song_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.song_id AS near, b.song_id AS far
    FROM songs AS a
    JOIN songs AS b USING (artist_name, title)
    WHERE abs(a.duration - b.duration) <= 1
),
reach (song_id, reached) AS (
    SELECT song_id, song_id FROM songs
    UNION
    SELECT song_id, far FROM reach JOIN links ON near = reached
)
SELECT song_id, min(reached) AS canonical_id, count(*) AS group_size FROM reach GROUP BY song_id
