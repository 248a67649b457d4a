WITH bands AS (
    SELECT crawl_id, unnest([1, 2, 3, 4, 5, 6])::BIGINT AS sort_position,
           unnest(['0-1K', '1K-10K', '10K-50K', '50K-100K', '100K-500K', '500K+']) AS votes_bin,
           unnest([0, 1001, 10001, 50001, 100001, 500001]) AS low,
           unnest([1000, 10000, 50000, 100000, 500000, 9007199254740992]) AS high
    FROM (SELECT DISTINCT crawl_id FROM cohorts)
)
SELECT bands.crawl_id, votes_bin, count(tconst) AS title_count, avg(average_rating) AS mean_rating,
       median(average_rating) AS median_rating, avg(num_votes) AS mean_votes, sort_position
FROM bands LEFT JOIN cohorts c
  ON c.crawl_id = bands.crawl_id AND num_votes BETWEEN low AND high AND average_rating IS NOT NULL
GROUP BY bands.crawl_id, votes_bin, sort_position
