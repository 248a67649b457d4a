SELECT crawl_id, 'preferred_runtime_bin' AS recommendation_key,
       first(runtime_bin ORDER BY mean_rating DESC, sort_position) AS recommendation,
       'This is the best-rated runtime band with enough listed titles.' AS reason
FROM cohort_runtime_bins WHERE title_count >= 20 GROUP BY crawl_id
UNION ALL
SELECT crawl_id, 'high_consensus_vote_threshold',
       coalesce(trunc(votes_threshold)::BIGINT::VARCHAR, 'N/A'),
       'A title needs about this many votes to be in the most voted quarter of the list.'
FROM cohort_winner_thresholds
