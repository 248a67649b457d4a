SELECT 'stage1_titles' AS table_name, count(*) AS row_count FROM unique_titles
UNION ALL SELECT 'mart_stage1_genre_rating', count(*) FROM genre_summary
UNION ALL SELECT 'mart_stage1_decade_rating', count(*) FROM decade_summary
UNION ALL SELECT 'mart_stage1_runtime_bins', count(*) FROM runtime_bin_summary
UNION ALL SELECT 'mart_stage1_votes_bins', count(*) FROM votes_bin_summary
UNION ALL SELECT 'stage2_top1000', count(*) FROM list_clean
UNION ALL SELECT 'mart_stage2_genre_structure', count(*) FROM cohort_genre_structure
UNION ALL SELECT 'mart_stage2_votes_bins', count(*) FROM cohort_votes_bins
UNION ALL SELECT 'mart_stage2_core_profile', count(*) FROM cohort_core_profile
UNION ALL SELECT 'mart_stage2_decade_genre_hotspots', count(*) FROM cohort_decade_genre_hotspots
UNION ALL SELECT 'mart_stage2_strategy', count(*) FROM cohort_recommendations
