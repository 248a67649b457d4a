SELECT 'full' AS subset, count(*) AS row_count, avg(average_rating) AS mean_rating,
       avg(num_votes) AS mean_votes
FROM catalog_rows
UNION ALL
SELECT 'numVotes>=1000', count(*), avg(average_rating), avg(num_votes) FROM catalog_rows WHERE hc
