WITH RECURSIVE standings AS (
    SELECT crawl_id, tconst,
           1 - (list_rank - 1) / count(*) OVER (PARTITION BY crawl_id) AS standing
    FROM list_clean
), strengths(iteration, crawl_id, strength) AS (
    SELECT DISTINCT 0, crawl_id, 0::DOUBLE FROM standings
    UNION ALL
    SELECT iteration + 1, crawl_id, avg(score - standing)
    FROM (SELECT *, avg(standing + strength) OVER (PARTITION BY tconst) AS score
          FROM standings JOIN strengths USING (crawl_id) WHERE iteration < 9)
    GROUP BY iteration, crawl_id
)
SELECT tconst, count(*) AS list_count, avg(standing + strength) AS score
FROM standings JOIN strengths USING (crawl_id)
WHERE iteration = 9
GROUP BY tconst
