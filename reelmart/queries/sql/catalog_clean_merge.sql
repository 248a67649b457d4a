SELECT * EXCLUDE (basics_line_no, ratings_line_no)
FROM typed_basics LEFT JOIN typed_ratings USING (tconst)
