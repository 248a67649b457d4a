WITH usable AS (
    SELECT * FROM catalog_rows WHERE num_votes IS NOT NULL AND average_rating IS NOT NULL
)
SELECT votes_bin, $mean(average_rating) AS mean_rating_full, $mean(hc_rating) AS mean_rating_hc,
       abs(mean_rating_full - mean_rating_hc) AS abs_diff, sort_position
FROM vote_bands LEFT JOIN usable ON num_votes BETWEEN low AND high
WHERE EXISTS (FROM usable WHERE hc)
GROUP BY votes_bin, sort_position
