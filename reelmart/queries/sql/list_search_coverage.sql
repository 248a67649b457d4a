WITH ranges AS (
    SELECT crawl_id, coalesce(nullif(min_rating, 'NaN'::DOUBLE), 8) AS low,
           coalesce(nullif(max_rating, 'NaN'::DOUBLE), 10) AS high
    FROM (SELECT DISTINCT crawl_id FROM list_clean) LEFT JOIN crawl_runs USING (crawl_id)
), listed AS (
    SELECT crawl_id, count(*) AS cohort_rows,
           count(*) FILTER (average_rating NOT BETWEEN low AND high) AS off_range_titles
    FROM list_clean JOIN ranges USING (crawl_id)
    GROUP BY crawl_id
), qualifying AS (
    SELECT crawl_id, count(*) AS titles, count(list_rank) AS captured,
           first(tconst ORDER BY votes DESC NULLS LAST, tconst) FILTER (list_rank IS NULL) AS missed
    FROM (SELECT crawl_id, tconst, num_votes AS votes
          FROM ranges JOIN unique_titles ON average_rating BETWEEN low AND high)
    LEFT JOIN list_clean USING (crawl_id, tconst)
    GROUP BY crawl_id
)
SELECT listed.*, coalesce(titles, 0) AS qualifying_titles, coalesce(captured, 0) AS captured_titles,
       captured / titles AS coverage, missed AS top_missed_tconst
FROM listed LEFT JOIN qualifying USING (crawl_id)
