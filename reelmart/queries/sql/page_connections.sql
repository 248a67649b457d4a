SELECT crawl_id, page_no,
       CASE WHEN document IS NULL THEN 'unreadable'
            WHEN json_type(document, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            WHEN connection IS NULL THEN 'no_connection'
            ELSE 'found' END AS status,
       member_path AS connection_path,
       json_array_length(connection, '$.edges')::BIGINT AS edge_count,
       CASE WHEN json_type(connection, '$.pageInfo.endCursor') = 'VARCHAR'
            THEN nullif(connection ->> '$.pageInfo.endCursor', '') END AS stated_cursor,
       CASE WHEN json_type(connection, '$.pageInfo.hasNextPage') = 'BOOLEAN'
            THEN (connection ->> '$.pageInfo.hasNextPage') = 'true' END AS has_next_page
FROM page_documents LEFT JOIN found_connections USING (crawl_id, page_no)
