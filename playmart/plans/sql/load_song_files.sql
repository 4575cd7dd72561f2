SELECT * EXCLUDE (file_path, bad_key, reason) FROM ${typed_songs} WHERE reason IS NULL
