SELECT genre, $mean(average_rating) AS mean_rating_full, $mean(hc_rating) AS mean_rating_hc,
       abs(mean_rating_full - mean_rating_hc) AS abs_diff,
       row_number() OVER (ORDER BY mean_rating_full DESC, genre) AS sort_position
FROM rated_tags
GROUP BY genre
HAVING count(*) >= 30 AND count(hc_rating) >= 30
