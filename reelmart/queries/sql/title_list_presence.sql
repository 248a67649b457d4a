SELECT tconst, count(*) AS list_count, count(*) FILTER (core_winner) AS winner_count,
       min(list_rank) AS best_rank, first(crawl_id ORDER BY list_rank, crawl_id) AS best_crawl_id,
       avg(list_rank) AS mean_rank,
       row_number() OVER (ORDER BY list_count DESC, winner_count DESC, best_rank, tconst)
           AS overall_rank
FROM flagged_cohorts
GROUP BY tconst
