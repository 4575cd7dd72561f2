-- The key and the user, if any, of each stored row of the star.
SELECT 'songplays' AS table_name, (row_number() OVER ())::VARCHAR AS key, user_id FROM ${facts}
UNION ALL SELECT 'users', user_id, user_id FROM ${build_users}
UNION ALL SELECT 'songs', song_id, NULL FROM ${build_songs}
UNION ALL SELECT 'artists', artist_id, NULL FROM ${build_artists}
UNION ALL SELECT 'time', start_time::VARCHAR, NULL FROM ${build_time}
