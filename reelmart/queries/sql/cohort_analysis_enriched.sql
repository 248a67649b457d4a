-- read cohorts as cohort_enrich
SELECT * FROM cohort_recommendations
UNION ALL
SELECT crawl_id, 'target_genres_by_penetration', string_agg(genre, ', ' ORDER BY sort_position),
       'These genres place the largest share of their catalog titles on the list.'
FROM genre_penetration WHERE sort_position <= 3 GROUP BY crawl_id
