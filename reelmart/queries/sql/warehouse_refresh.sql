SELECT table_name, label, coalesce(now.title_count, 0) AS title_count, now.mean_rating, now.mean_votes,
       coalesce(was.title_count, 0) AS previous_count, was.mean_rating AS previous_mean_rating
FROM (FROM mart_versions WHERE version = 'refreshed' AND label NOTNULL) AS now
FULL JOIN (FROM mart_versions WHERE version = 'merged' AND label NOTNULL) AS was
USING (table_name, label)
