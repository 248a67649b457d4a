SELECT genre, count(*) AS title_count, $mean(average_rating) AS mean_rating,
       avg(num_votes) AS mean_votes,
       row_number() OVER (ORDER BY mean_rating DESC, title_count DESC, genre) AS sort_position
FROM rated_tags
GROUP BY genre
