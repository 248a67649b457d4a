SELECT crawl_id, decade, count(*) AS title_count, avg(average_rating) AS mean_rating,
       avg(num_votes) AS mean_votes
FROM cohorts
WHERE decade IS NOT NULL AND average_rating IS NOT NULL
GROUP BY crawl_id, decade
