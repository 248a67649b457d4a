SELECT tconst, d.num_votes AS dump_votes, observed_at AS entered_at, r.average_rating, r.num_votes
FROM readings r LEFT JOIN first_ratings d USING (tconst)
WHERE r.num_votes >= 1000 AND (d.num_votes IS NULL OR d.num_votes < 1000)
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY observed_at, update_id) = 1
