SELECT * EXCLUDE (rejected) FROM ${artist_candidates} WHERE NOT rejected
