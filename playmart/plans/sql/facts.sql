-- The rows of the fact table without their ids, whose values are left open.
SELECT * EXCLUDE (rejected) FROM ${songplay_candidates} WHERE NOT rejected
