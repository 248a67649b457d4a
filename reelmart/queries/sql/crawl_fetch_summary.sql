SELECT crawl_id,
       IF(is_valid IS NULL, 'https://api.titles.example/', endpoint) AS endpoint,
       IF(is_valid IS NULL, 'AdvancedTitleSearch', operation_name) AS operation_name,
       IF(is_valid IS NULL, 'default', query_hash) AS query_hash,
       is_valid IS NOT NULL AS uses_start_url, coalesce(page_size, 50) AS page_size,
       crawl_audit.* EXCLUDE (crawl_id)
FROM crawl_audit LEFT JOIN request_url_parse USING (crawl_id) LEFT JOIN crawl_runs USING (crawl_id)
