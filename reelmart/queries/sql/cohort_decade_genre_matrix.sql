SELECT crawl_id, decade, list(genre ORDER BY genre) AS genre_names,
       list(title_count ORDER BY genre) AS title_counts
FROM cohort_decade_grid
GROUP BY crawl_id, decade
