WITH listed AS (
    SELECT crawl_id, genre, count(DISTINCT tconst) AS cohort_count
    FROM (SELECT crawl_id, tconst, unnest($known_tags(genres)) AS genre FROM cohort_enrich)
    GROUP BY crawl_id, genre
), sizes AS (
    SELECT crawl_id, count(*) AS size FROM cohort_enrich GROUP BY crawl_id
)
SELECT crawl_id, genre, cohort_count, full_count, cohort_count / full_count AS penetration_ratio,
       cohort_count / size AS cohort_share,
       row_number() OVER (PARTITION BY crawl_id ORDER BY penetration_ratio DESC NULLS LAST, genre)
           AS sort_position
FROM listed JOIN sizes USING (crawl_id) LEFT JOIN catalog_genre_titles USING (genre)
WHERE EXISTS (FROM catalog_genre_titles)
