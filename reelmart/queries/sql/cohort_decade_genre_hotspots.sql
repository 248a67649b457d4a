SELECT crawl_id, decade, genre AS top_genre_by_count, title_count AS top_genre_count,
       mean_rating AS top_genre_mean_rating,
       dense_rank() OVER (PARTITION BY crawl_id ORDER BY decade) AS sort_position
FROM cohort_decade_cells
QUALIFY 1 = row_number() OVER (
    PARTITION BY crawl_id, decade ORDER BY title_count DESC, mean_rating DESC NULLS LAST, genre)
