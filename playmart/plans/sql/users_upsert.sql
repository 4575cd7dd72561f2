SELECT * EXCLUDE (first_ts, ever_paid) FROM ${current_users}
