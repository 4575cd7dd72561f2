WITH cleaned AS (
    SELECT
        *,
        list_transform(
            doc ->> [
                'artist', 'auth', 'firstName', 'gender', 'lastName', 'level', 'location', 'method',
                'page', 'registration', 'sessionId', 'song', 'status', 'userAgent', 'userId'
            ],
            lambda value: ${cleaned_text}
        ) AS t
    FROM ${log_line_values}
    WHERE reason IS NULL
)
SELECT
    t[1] AS artist, t[2] AS auth, t[3] AS firstname, t[4] AS gender, iteminsession,
    t[5] AS lastname, length, t[6] AS level, t[7] AS location, t[8] AS method, t[9] AS page,
    t[10] AS registration, t[11] AS sessionid, t[12] AS song, t[13] AS status, ts,
    t[14] AS useragent, t[15] AS userid,
    try_cast(regexp_extract(file_path, '(^|/)(\d{4}-\d\d-\d\d)[^/]*$', 2) AS DATE) AS log_date
FROM cleaned
