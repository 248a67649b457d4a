-- The export paths depend on the workspace, so only names and row counts are defined here.
SELECT 'stage1_genre_top10' AS report_name, count(*) AS row_count FROM top_rated_genres
UNION ALL SELECT 'stage1_decade_trend', count(*) FROM decade_summary
UNION ALL SELECT 'stage1_runtime_bins', count(*) FROM runtime_bin_summary
UNION ALL SELECT 'stage2_genre_structure', count(*) FROM cohort_genre_structure
UNION ALL SELECT 'stage2_votes_bins', count(*) FROM cohort_votes_bins
UNION ALL SELECT 'stage2_core_profile', count(*) FROM cohort_core_profile
UNION ALL SELECT 'stage2_decade_genre_hotspots', count(*) FROM cohort_decade_genre_hotspots
UNION ALL SELECT 'cross_stage_genre_bias', count(*) FROM cross_stage_genre_bias
