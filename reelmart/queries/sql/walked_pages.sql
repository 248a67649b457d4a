WITH fresh AS (
    SELECT crawl_id, page_no, count(*) AS new_ids FROM first_sightings GROUP BY crawl_id, page_no
), tested AS (
    SELECT *, CASE WHEN item_count = 0 THEN 'no_rows'
                   WHEN sum(new_ids) OVER (PARTITION BY crawl_id ORDER BY page_no) >= row_limit
                       THEN 'limit'
                   WHEN end_cursor IS NULL THEN 'no_cursor'
                   WHEN NOT has_next_page THEN 'last_page' END AS stop
    FROM page_states LEFT JOIN fresh USING (crawl_id, page_no)
)
SELECT *, row_limit >= 1 AND 0 = count(stop) OVER (
              PARTITION BY crawl_id ORDER BY page_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS walked
FROM tested
