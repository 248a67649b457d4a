SELECT crawl_id, page_no, count(tconst) AS item_count, any_value(end_cursor) AS end_cursor,
       any_value(has_next_page) AS has_next_page, coalesce(any_value(row_limit), 1000) AS row_limit
FROM page_documents
LEFT JOIN page_items USING (crawl_id, page_no)
LEFT JOIN crawl_runs USING (crawl_id)
GROUP BY crawl_id, page_no
