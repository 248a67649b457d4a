WITH usable AS (
    SELECT * FROM catalog_rows WHERE runtime_minutes IS NOT NULL AND average_rating IS NOT NULL
)
SELECT runtime_bin, $mean(average_rating) AS mean_rating_full, $mean(hc_rating) AS mean_rating_hc,
       abs(mean_rating_full - mean_rating_hc) AS abs_diff, sort_position
FROM runtime_bands LEFT JOIN usable ON runtime_minutes BETWEEN low AND least(high, 9999)
WHERE EXISTS (FROM usable WHERE hc)
GROUP BY runtime_bin, sort_position
