WITH metrics(metric, full_value, hc_value, abs_diff, threshold) AS (
    SELECT 'overall_mean_rating_diff', $mean(average_rating), $mean(hc_rating),
           abs($mean(average_rating) - $mean(hc_rating)), 0.2::DOUBLE
    FROM catalog_rows
    UNION ALL
    SELECT 'genre_mean_abs_diff', avg(mean_rating_full), avg(mean_rating_hc), avg(abs_diff), 0.2
    FROM genre_compare
    UNION ALL
    SELECT 'decade_mean_abs_diff', avg(mean_rating_full), avg(mean_rating_hc), avg(abs_diff), 0.2
    FROM decade_compare
    UNION ALL
    SELECT 'runtime_bin_mean_abs_diff', avg(mean_rating_full), avg(mean_rating_hc),
           avg(abs_diff), 0.2
    FROM runtime_bin_compare
    UNION ALL
    SELECT 'votes_bin_mean_abs_diff', avg(mean_rating_full), avg(mean_rating_hc),
           avg(abs_diff), 0.15
    FROM votes_bin_compare
    UNION ALL
    SELECT 'runtime_rating_corr_diff', corr_full, corr_hc, abs_diff, 0.1 FROM runtime_rating_corr
    UNION ALL
    SELECT 'genre_top10_rank_shift_max', 0, 0, max(rank_shift), 3 FROM genre_rank_shift
)
SELECT *, coalesce(abs_diff > threshold, false) AS changed_flag FROM metrics
