SELECT crawl_id, round(quantile_cont(average_rating, 0.75), 12) AS rating_threshold,
       quantile_cont(num_votes, 0.75) AS votes_threshold
FROM cohorts
GROUP BY crawl_id
