WITH usable AS (
    SELECT * FROM catalog_rows WHERE num_votes IS NOT NULL AND average_rating IS NOT NULL
)
SELECT votes_bin, count(tconst) AS title_count, $mean(average_rating) AS mean_rating, sort_position
FROM vote_bands LEFT JOIN usable ON num_votes BETWEEN low AND high
WHERE EXISTS (FROM usable)
GROUP BY votes_bin, sort_position
