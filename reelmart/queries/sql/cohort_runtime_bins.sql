WITH usable AS (
    SELECT * FROM cohorts WHERE runtime_minutes IS NOT NULL AND average_rating IS NOT NULL
), bands AS (
    SELECT crawl_id, unnest((SELECT list(band) FROM runtime_bands band), recursive := true)
    FROM (SELECT DISTINCT crawl_id FROM usable)
)
SELECT bands.crawl_id, runtime_bin, count(tconst) AS title_count,
       $mean(average_rating) AS mean_rating, avg(num_votes) AS mean_votes, sort_position
FROM bands LEFT JOIN usable
  ON usable.crawl_id = bands.crawl_id AND runtime_minutes BETWEEN low AND high
GROUP BY bands.crawl_id, runtime_bin, sort_position
