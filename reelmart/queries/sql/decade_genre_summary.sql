SELECT decade, genre, count(*) AS title_count, $mean(average_rating) AS mean_rating
FROM rated_tags
WHERE decade IS NOT NULL
GROUP BY decade, genre
