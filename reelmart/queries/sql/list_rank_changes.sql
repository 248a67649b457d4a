WITH pairs AS (
    SELECT crawl_id,
           lag(crawl_id) OVER (PARTITION BY search_id ORDER BY started_at, crawl_id)
               AS previous_crawl_id
    FROM crawl_runs
    WHERE search_id IS NOT NULL AND crawl_id IN (SELECT crawl_id FROM list_clean)
    QUALIFY previous_crawl_id IS NOT NULL
), present AS (
    SELECT crawl_id, previous_crawl_id, tconst, list_rank
    FROM pairs JOIN list_clean USING (crawl_id)
), past AS (
    SELECT pairs.crawl_id, previous_crawl_id, tconst, list_rank AS previous_rank
    FROM pairs JOIN list_clean l ON l.crawl_id = previous_crawl_id
)
SELECT crawl_id, tconst, previous_crawl_id, list_rank, previous_rank,
       previous_rank - list_rank AS places_gained,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN list_rank IS NULL THEN 'left'
            WHEN places_gained > 0 THEN 'up' WHEN places_gained < 0 THEN 'down' ELSE 'same'
       END AS movement
FROM present FULL JOIN past USING (crawl_id, previous_crawl_id, tconst)
