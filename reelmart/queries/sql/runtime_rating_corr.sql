SELECT count(*) AS pairs_full, count(hc_rating) AS pairs_hc,
       CASE WHEN count(DISTINCT runtime_minutes) > 1 AND count(DISTINCT average_rating) > 1
            THEN corr(runtime_minutes, average_rating) END AS corr_full,
       CASE WHEN count(DISTINCT runtime_minutes) FILTER (hc) > 1 AND count(DISTINCT hc_rating) > 1
            THEN corr(runtime_minutes, hc_rating) END AS corr_hc,
       abs(corr_full - corr_hc) AS abs_diff
FROM catalog_rows
WHERE runtime_minutes IS NOT NULL AND average_rating IS NOT NULL
