WITH target AS (SELECT * EXCLUDE (variants) FROM ${songs_one_per_key}),
delivery AS (
    WITH staging_songs AS ${load_song_files}
    SELECT * EXCLUDE (variants) FROM ${songs_one_per_key}
)
SELECT
    d.*,
    CASE WHEN t.song_id IS NULL THEN 'inserted' WHEN d = t THEN 'unchanged' ELSE 'updated' END
        AS action
FROM delivery AS d
LEFT JOIN target AS t ON t.song_id = d.song_id
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN delivery USING (song_id)
