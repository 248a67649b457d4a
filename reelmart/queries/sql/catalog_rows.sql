SELECT *, $decade(start_year) AS decade, coalesce(num_votes >= 1000, false) AS hc,
       CASE WHEN num_votes >= 1000 THEN average_rating END AS hc_rating
FROM catalog_clean_merge
