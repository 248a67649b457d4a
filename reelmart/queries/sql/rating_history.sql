WITH marked AS (
    SELECT *, average_rating IS DISTINCT FROM lag(average_rating) OVER timeline
              OR num_votes IS DISTINCT FROM lag(num_votes) OVER timeline AS changed
    FROM readings_per_instant
    WINDOW timeline AS (PARTITION BY tconst ORDER BY observed_at)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY tconst ORDER BY observed_at)
              AS version_no
    FROM marked
)
SELECT tconst, version_no, average_rating, num_votes, min(observed_at) AS valid_from,
       lead(min(observed_at)) OVER (PARTITION BY tconst ORDER BY version_no) AS valid_to,
       count(*) AS reading_count
FROM numbered
GROUP BY tconst, version_no, average_rating, num_votes
