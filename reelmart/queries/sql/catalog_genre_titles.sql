SELECT genre, count(DISTINCT tconst) AS full_count
FROM (SELECT tconst, unnest($known_tags(genres)) AS genre FROM catalog_clean_merge)
GROUP BY genre
