-- read staged_rows as collected_rows
SELECT * FROM cross_stage_genre_bias
