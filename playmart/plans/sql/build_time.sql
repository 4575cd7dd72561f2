SELECT * EXCLUDE (rejected) FROM ${time_candidates} WHERE NOT rejected
