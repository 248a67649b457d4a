SELECT decade, $mean(average_rating) AS mean_rating_full, $mean(hc_rating) AS mean_rating_hc,
       abs(mean_rating_full - mean_rating_hc) AS abs_diff
FROM catalog_rows
WHERE decade IS NOT NULL
GROUP BY decade
HAVING count(hc_rating) > 0
