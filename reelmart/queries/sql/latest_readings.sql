SELECT * FROM readings
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, update_id DESC) = 1
