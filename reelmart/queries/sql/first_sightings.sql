SELECT * FROM page_title_fields
QUALIFY row_number() OVER (PARTITION BY crawl_id, tconst ORDER BY page_no, edge_no) = 1
