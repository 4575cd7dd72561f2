WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, artist_name FROM staging_songs WHERE artist_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.artist_id AS near, b.artist_id AS far
    FROM names AS a
    JOIN names AS b USING (artist_name)
),
reach (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT artist_id, far FROM reach JOIN links ON near = reached
)
SELECT artist_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY artist_id
