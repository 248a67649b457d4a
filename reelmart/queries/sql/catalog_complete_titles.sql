SELECT * EXCLUDE (basics_line_no, ratings_line_no, gaps)
FROM catalog_gaps
WHERE ratings_line_no IS NOT NULL AND gaps <= 1
