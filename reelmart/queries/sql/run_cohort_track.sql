-- read staged_rows as collected_rows
-- read cohorts as cohort_enrich
SELECT crawl_id, 'stage2_genre_structure' AS report_name, sort_position, genre AS label,
       NULL::BIGINT AS decade, title_count, mean_rating
FROM cohort_genre_structure
UNION ALL
SELECT crawl_id, 'stage2_votes_bins', sort_position, votes_bin, NULL, title_count, mean_rating
FROM cohort_votes_bins
UNION ALL
SELECT crawl_id, 'stage2_core_profile', sort_position, group_name, NULL, title_count, mean_rating
FROM cohort_core_profile
UNION ALL
SELECT crawl_id, 'stage2_decade_genre_hotspots', sort_position, top_genre_by_count, decade,
       top_genre_count, top_genre_mean_rating
FROM cohort_decade_genre_hotspots
