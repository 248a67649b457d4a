SELECT crawl_id, group_name, 'averageRating' AS metric, mean_rating AS metric_value
FROM cohort_core_profile
UNION ALL
SELECT crawl_id, group_name, 'numVotes', mean_votes FROM cohort_core_profile
UNION ALL
SELECT crawl_id, group_name, 'runtimeMinutes', mean_runtime FROM cohort_core_profile
WHERE crawl_id IN (SELECT crawl_id FROM cohort_core_profile WHERE mean_runtime IS NOT NULL)
