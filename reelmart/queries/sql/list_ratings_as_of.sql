SELECT l.crawl_id, l.tconst, observed_at, r.average_rating AS rating_then,
       r.num_votes AS votes_then, l.num_votes - r.num_votes AS votes_gap
FROM (SELECT * FROM list_clean LEFT JOIN crawl_runs USING (crawl_id)) l
ASOF LEFT JOIN readings_per_instant r ON l.tconst = r.tconst AND l.started_at >= r.observed_at
