SELECT * FROM readings
QUALIFY row_number() OVER (PARTITION BY tconst, observed_at ORDER BY update_id DESC) = 1
