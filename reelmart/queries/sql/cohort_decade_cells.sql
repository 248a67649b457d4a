SELECT crawl_id, decade, genre, count(DISTINCT tconst) AS title_count,
       $mean(average_rating) AS mean_rating
FROM cohort_tags
WHERE decade IS NOT NULL
GROUP BY crawl_id, decade, genre
