SELECT t.* REPLACE (coalesce(r.average_rating, t.average_rating) AS average_rating,
                    coalesce(r.num_votes, t.num_votes) AS num_votes)
FROM unique_titles t LEFT JOIN latest_readings r USING (tconst)
