SELECT crawl_id, genre, count(DISTINCT tconst) AS title_count, avg(average_rating) AS mean_rating,
       avg(num_votes) AS mean_votes,
       row_number() OVER (PARTITION BY crawl_id ORDER BY title_count DESC, genre) AS sort_position
FROM cohort_tags
GROUP BY crawl_id, genre
