SELECT crawl_id, IF(core_winner, 'core_winners', 'others') AS group_name, core_winner,
       count(*) AS title_count, avg(average_rating) AS mean_rating, avg(num_votes) AS mean_votes,
       avg(runtime_minutes) AS mean_runtime, avg(start_year) AS mean_year,
       row_number() OVER (PARTITION BY crawl_id ORDER BY core_winner DESC) AS sort_position
FROM flagged_cohorts
GROUP BY crawl_id, core_winner
