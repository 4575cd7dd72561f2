SELECT * EXCLUDE (inserted_batch, updated_batch) FROM ${current_users}
