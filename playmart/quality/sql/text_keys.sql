-- The JSON keys that fill text columns.
SELECT
    'log_lines' AS source,
    unnest([
        'artist', 'auth', 'firstName', 'gender', 'lastName', 'level', 'location', 'method',
        'page', 'registration', 'sessionId', 'song', 'status', 'userAgent', 'userId'
    ]) AS json_key
UNION ALL
SELECT
    'song_files',
    unnest(['num_songs', 'artist_id', 'artist_location', 'artist_name', 'song_id', 'title'])
