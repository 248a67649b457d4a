WITH RECURSIVE links AS (
    SELECT crawl_id, page_no, url IS NOT NULL AS is_valid,
           CASE WHEN json_type(variables_json, '$.after') = 'VARCHAR'
                THEN nullif(variables_json ->> '$.after', '') END AS asks,
           CASE WHEN has_next_page IS NOT false THEN end_cursor END AS gives
    FROM page_documents
    JOIN page_states USING (crawl_id, page_no)
    LEFT JOIN parsed_urls ON url = request_url
), reached(crawl_id, page_no, chain_depth) USING KEY (crawl_id, page_no) AS (
    SELECT crawl_id, page_no, 1::BIGINT FROM links WHERE is_valid AND asks IS NULL
    UNION ALL
    SELECT DISTINCT later.crawl_id, later.page_no, chain_depth + 1
    FROM reached
    JOIN links earlier USING (crawl_id, page_no)
    JOIN links later ON later.crawl_id = earlier.crawl_id AND later.asks = earlier.gives
    WHERE NOT EXISTS (
        FROM recurring.reached seen
        WHERE seen.crawl_id = later.crawl_id AND seen.page_no = later.page_no)
)
SELECT crawl_id, page_no, chain_depth, coalesce(chain_depth = page_no, false) AS in_order
FROM links LEFT JOIN reached USING (crawl_id, page_no)
