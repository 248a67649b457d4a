SELECT 'stage1_genre_top10' AS report_name, sort_position, genre AS label, title_count, mean_rating,
       mean_votes
FROM top_rated_genres
UNION ALL
SELECT 'stage1_decade_trend', sort_position, decade::VARCHAR, title_count, mean_rating, mean_votes
FROM decade_summary
UNION ALL
SELECT 'stage1_runtime_bins', sort_position, runtime_bin, title_count, mean_rating, mean_votes
FROM runtime_bin_summary
