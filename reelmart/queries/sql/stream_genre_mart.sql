-- read catalog_clean_merge as current_titles
SELECT genre, count(*) AS title_count, avg(average_rating) AS mean_rating,
       avg(num_votes) AS mean_votes, count(hc_rating) AS hc_count, avg(hc_rating) AS mean_rating_hc
FROM rated_tags
GROUP BY genre
