SELECT tconst, observed_at::DATE AS rating_date, count(*) AS reading_count,
       last(average_rating ORDER BY observed_at, update_id) AS closing_rating,
       last(num_votes ORDER BY observed_at, update_id) AS closing_votes,
       closing_votes - first(num_votes ORDER BY observed_at, update_id) AS votes_gained
FROM readings
GROUP BY tconst, rating_date
