SELECT * EXCLUDE (rejected) FROM ${user_candidates} WHERE NOT rejected
