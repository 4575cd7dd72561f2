SELECT DISTINCT *, name IS NULL AS rejected FROM ${assignment_cast} WHERE artist_id IS NOT NULL
