-- The columns that the seven tables are declared with.
WITH declared (table_name, columns) AS (
    VALUES
    (
        'staging_events',
        'artist auth firstname gender iteminsession:int lastname length:decimal(18,0) level '
        || 'location method page registration sessionid song status ts:timestamp_ntz useragent '
        || 'userid log_date:date'
    ),
    (
        'staging_songs',
        'num_songs artist_id artist_latitude:decimal(18,0) artist_longitude:decimal(18,0) '
        || 'artist_location artist_name song_id title duration:double year:smallint'
    ),
    (
        'songplays',
        'songplay_id:bigint start_time:timestamp_ntz user_id level song_id artist_id session_id '
        || 'location user_agent'
    ),
    ('users', 'user_id first_name last_name gender level'),
    ('songs', 'song_id title artist_id year duration:double'),
    ('artists', 'artist_id name location latitude longitude:double'),
    ('time', 'start_time:timestamp_ntz hour:int day:int week:int month:int year:int weekday:int')
)
SELECT
    table_name,
    position::INTEGER AS position,
    split_part(entry, ':', 1) AS column_name,
    coalesce(nullif(split_part(entry, ':', 2), ''), 'string') AS data_type
FROM declared, unnest(string_split(columns, ' ')) WITH ORDINALITY AS c (entry, position)
