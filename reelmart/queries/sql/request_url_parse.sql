SELECT crawl_id, url IS NOT NULL AS is_valid, endpoint, operation_name, variables_json, query_hash
FROM crawl_runs LEFT JOIN parsed_urls ON url = start_url
WHERE start_url <> ''
