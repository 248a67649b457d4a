SELECT genre, title_count, mean_rating, mean_votes,
       row_number() OVER (ORDER BY mean_rating DESC, genre) AS sort_position
FROM genre_summary
ORDER BY mean_rating DESC, genre
LIMIT 10
