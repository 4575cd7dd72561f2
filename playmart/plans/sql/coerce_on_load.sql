SELECT * EXCLUDE (reason) FROM ${typed_songs} WHERE reason IS DISTINCT FROM 'malformed'
