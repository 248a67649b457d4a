WITH minimums AS (
    SELECT unnest([10, 50, 100, 500, 1000, 5000, 10000, 50000, 100000, 500000])::BIGINT AS min_votes
), swept AS (
    SELECT min_votes,
           (SELECT count(*) FROM catalog_rows WHERE num_votes >= min_votes) AS hc_rows,
           (SELECT abs(avg(average_rating) - avg(IF(num_votes >= min_votes, average_rating, NULL)))
            FROM catalog_rows) AS overall_abs_diff,
           (SELECT avg(abs(everything - well_voted)) FROM (
                SELECT avg(average_rating) AS everything,
                       avg(IF(num_votes >= min_votes, average_rating, NULL)) AS well_voted
                FROM rated_tags GROUP BY genre HAVING count_if(num_votes >= min_votes) >= 30
           )) AS genre_abs_diff,
           (SELECT avg(abs(everything - well_voted)) FROM (
                SELECT avg(average_rating) AS everything,
                       avg(IF(num_votes >= min_votes, average_rating, NULL)) AS well_voted
                FROM catalog_rows WHERE decade IS NOT NULL GROUP BY decade
           )) AS decade_abs_diff
    FROM minimums
)
SELECT *, coalesce(greatest(overall_abs_diff, genre_abs_diff, decade_abs_diff) > 0.2, false)
          AS changed_flag
FROM swept
