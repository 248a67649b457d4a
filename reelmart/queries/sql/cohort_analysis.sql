SELECT crawl_id, count(*) AS cohort_rows,
       round(quantile_cont(average_rating, 0.75), 4) AS core_rating_threshold_p75,
       trunc(quantile_cont(num_votes, 0.75))::BIGINT AS core_votes_threshold_p75,
       concat_ws(',',
                 IF(count(start_year + average_rating) = 0, 'decade_rating', NULL),
                 IF(count(runtime_minutes) = 0, 'core_runtime_panel', NULL),
                 IF(count(runtime_minutes + average_rating) = 0, 'runtime_bin_analysis', NULL),
                 IF(crawl_id NOT IN (SELECT crawl_id FROM cohort_tags), 'genre_structure', NULL),
                 'genre_penetration') AS skipped
FROM cohorts
GROUP BY crawl_id
