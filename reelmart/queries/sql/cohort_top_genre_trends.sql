WITH ranked AS (
    SELECT crawl_id, genre,
           row_number() OVER (PARTITION BY crawl_id ORDER BY sum(title_count) DESC, genre)
               AS genre_rank
    FROM cohort_decade_cells GROUP BY crawl_id, genre
)
SELECT crawl_id, genre, decade, genre_rank, title_count
FROM cohort_decade_grid JOIN ranked USING (crawl_id, genre)
WHERE genre_rank <= 6
