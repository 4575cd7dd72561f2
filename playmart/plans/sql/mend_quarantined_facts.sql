WITH entries AS (SELECT * EXCLUDE (rejected) FROM ${songplay_candidates} WHERE rejected),
sessions AS (FROM ${session_summary}),
periods AS (FROM ${user_level_history}),
stored AS (SELECT to_json(f) AS content FROM ${facts} AS f),
with_user AS (
    SELECT * REPLACE (coalesce(user_id, (
        SELECT if(count(*) = 1, min(s.user_id), NULL) FROM sessions AS s
        WHERE s.session_id = e.session_id AND e.start_time BETWEEN started AND ended
    )) AS user_id)
    FROM entries AS e
),
mended AS (
    SELECT e.* REPLACE (coalesce(e.level, p.level) AS level)
    FROM with_user AS e
    LEFT JOIN periods AS p
    ON p.user_id = e.user_id AND valid_from <= start_time AND coalesce(start_time < valid_to, true)
)
SELECT
    m.*,
    CASE
        WHEN (start_time || user_id || level || song_id || artist_id || session_id) IS NULL
            THEN 'still_rejected'
        WHEN content IS NOT NULL THEN 'already_stored'
        ELSE 'added'
    END AS outcome,
    count(*) AS entries
FROM mended AS m
LEFT JOIN stored ON content = to_json(m)
GROUP BY ALL
