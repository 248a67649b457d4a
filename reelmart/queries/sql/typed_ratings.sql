SELECT line_no AS ratings_line_no, tconst, $number(average_rating) AS average_rating,
       $whole(num_votes) AS num_votes
FROM title_ratings
WHERE $text(tconst) IS NOT NULL
