SELECT tconst, coalesce(r.average_rating, d.average_rating) AS average_rating,
       coalesce(r.num_votes, d.num_votes) AS num_votes, observed_at,
       CASE WHEN d.tconst IS NULL THEN 'inserted'
            WHEN r.tconst IS NULL THEN 'unchanged'
            WHEN r.average_rating = d.average_rating AND r.num_votes = d.num_votes THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM first_ratings d FULL JOIN latest_readings r USING (tconst)
