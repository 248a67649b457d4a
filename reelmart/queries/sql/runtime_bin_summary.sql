WITH usable AS (
    SELECT * FROM catalog_rows WHERE runtime_minutes IS NOT NULL AND average_rating IS NOT NULL
)
SELECT runtime_bin, count(tconst) AS title_count, $mean(average_rating) AS mean_rating,
       avg(num_votes) AS mean_votes, sort_position
FROM runtime_bands LEFT JOIN usable ON runtime_minutes BETWEEN low AND least(high, 9999)
WHERE EXISTS (FROM usable)
GROUP BY runtime_bin, sort_position
