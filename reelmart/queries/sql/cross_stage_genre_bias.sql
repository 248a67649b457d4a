SELECT crawl_id, genre, listed.title_count AS cohort_count,
       coalesce(everything.title_count, 0) AS full_count,
       listed.title_count / everything.title_count AS cohort_to_full_ratio,
       row_number() OVER (
           PARTITION BY crawl_id ORDER BY cohort_to_full_ratio DESC NULLS LAST, genre
       ) AS sort_position
FROM cohort_genre_structure listed LEFT JOIN genre_summary everything USING (genre)
