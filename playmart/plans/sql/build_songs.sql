SELECT * EXCLUDE (rejected) FROM ${song_candidates} WHERE NOT rejected
