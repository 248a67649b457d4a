SELECT crawl_id, tconst, rating_threshold, votes_threshold, core_winner FROM flagged_cohorts
