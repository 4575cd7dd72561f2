-- The facts, without ids, that only the newly arrived song files give.
SELECT * FROM (WITH staging_songs AS ${load_song_files} SELECT * FROM ${facts})
EXCEPT
SELECT * FROM ${facts}
