-- Each distinct row that the events offer to a table of the star, as text.
SELECT 'songplays' AS table_name, to_json(c) AS content, rejected FROM ${songplay_candidates} AS c
UNION ALL SELECT 'users', to_json(c), rejected FROM ${user_candidates} AS c
UNION ALL SELECT 'time', to_json(c), rejected FROM ${time_candidates} AS c
