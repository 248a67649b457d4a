SELECT tconst, primary_title, genres, average_rating, num_votes
FROM unique_titles
WHERE tconst = 'tt0000001'
