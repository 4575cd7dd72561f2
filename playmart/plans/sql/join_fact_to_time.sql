SELECT * FROM ${facts} JOIN ${build_time} USING (start_time)
