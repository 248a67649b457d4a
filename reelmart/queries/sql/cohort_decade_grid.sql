SELECT crawl_id, decade, genre, coalesce(title_count, 0) AS title_count
FROM (SELECT DISTINCT crawl_id, decade FROM cohort_decade_cells)
JOIN (SELECT DISTINCT crawl_id, genre FROM cohort_decade_cells) USING (crawl_id)
LEFT JOIN cohort_decade_cells USING (crawl_id, decade, genre)
