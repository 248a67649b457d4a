WITH items AS (
    SELECT *, IF(json_type(edge, '$.cursor') = 'VARCHAR', edge ->> '$.cursor', '') AS item_cursor
    FROM item_nodes
)
SELECT crawl_id, page_no, edge_no, tconst, item_cursor,
       coalesce(stated_cursor,
                nullif(arg_max(item_cursor, edge_no) OVER (PARTITION BY crawl_id, page_no), ''))
           AS end_cursor,
       has_next_page
FROM items JOIN page_connections USING (crawl_id, page_no)
