WITH filled AS (
    SELECT
        'songplays' AS table_name, count(*) AS candidates,
        count(columns(* EXCLUDE (location, user_agent, rejected)))
    FROM ${songplay_candidates}
    UNION ALL BY NAME
    SELECT 'users' AS table_name, count(*) AS candidates, count(columns(* EXCLUDE (rejected)))
    FROM ${user_candidates}
    UNION ALL BY NAME
    SELECT 'songs' AS table_name, count(*) AS candidates, count(columns(* EXCLUDE (rejected)))
    FROM ${song_candidates}
    UNION ALL BY NAME
    SELECT 'artists' AS table_name, count(*) AS candidates, count(columns(['artist_id', 'name']))
    FROM ${artist_candidates}
    UNION ALL BY NAME
    SELECT 'time' AS table_name, count(*) AS candidates, count(columns(* EXCLUDE (rejected)))
    FROM ${time_candidates}
)
SELECT table_name, column_name, candidates, candidates - n AS null_rows, candidates = n AS passed
FROM filled
UNPIVOT (n FOR column_name IN (columns(* EXCLUDE (table_name, candidates))))
