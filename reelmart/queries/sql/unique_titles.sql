SELECT * EXCLUDE (basics_line_no, ratings_line_no)
FROM typed_basics LEFT JOIN typed_ratings USING (tconst)
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY basics_line_no, ratings_line_no) = 1
