SELECT DISTINCT *
FROM (SELECT update_id, $text(tconst) AS tconst, $number(average_rating) AS average_rating,
             $whole(num_votes) AS num_votes, observed_at
      FROM rating_updates)
WHERE tconst IS NOT NULL AND average_rating IS NOT NULL AND num_votes IS NOT NULL
