SELECT *, coalesce(average_rating >= rating_threshold AND num_votes >= votes_threshold, false)
          AS core_winner
FROM cohorts JOIN cohort_winner_thresholds USING (crawl_id)
