SELECT decade, count(*) AS title_count, $mean(average_rating) AS mean_rating,
       avg(num_votes) AS mean_votes, row_number() OVER (ORDER BY decade) AS sort_position
FROM catalog_rows
WHERE decade IS NOT NULL AND average_rating IS NOT NULL
GROUP BY decade
