SELECT DISTINCT crawl_id, page_no, fetched_at, request_url,
       CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload, NULL) END
           AS document
FROM api_pages
