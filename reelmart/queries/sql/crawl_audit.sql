SELECT crawl_id, row_limit AS limit_requested, count(*) AS pages_saved,
       count(*) FILTER (walked) AS pages_fetched, coalesce(any_value(kept), 0) AS rows_written,
       IF(row_limit < 1, 'limit', coalesce(any_value(stop) FILTER (walked), 'unfinished'))
           AS stop_reason
FROM walked_pages
LEFT JOIN (SELECT crawl_id, count(*) AS kept FROM crawl_collect GROUP BY crawl_id) USING (crawl_id)
GROUP BY crawl_id, row_limit
