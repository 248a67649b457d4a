SELECT tconst, average_rating, num_votes
FROM typed_ratings
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY ratings_line_no) = 1
