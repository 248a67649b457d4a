SELECT first_sightings.*,
       row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, edge_no) AS list_rank
FROM first_sightings JOIN walked_pages USING (crawl_id, page_no)
WHERE walked
QUALIFY list_rank <= row_limit
