SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS page_count,
       count(DISTINCT crawl_id) AS crawl_count, count(*) FILTER (status <> 'found') AS failed_pages,
       sum(page_states.item_count)::BIGINT AS item_count,
       sum(coalesce(edge_count, 0) - page_states.item_count)::BIGINT AS skipped_edges
FROM page_documents
JOIN page_connections USING (crawl_id, page_no)
JOIN page_states USING (crawl_id, page_no)
GROUP BY hour_start
