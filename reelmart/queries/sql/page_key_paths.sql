SELECT replace(tree.fullkey[3:], '"', '') AS key_path,
       count(DISTINCT (crawl_id, page_no, edge_no)) AS item_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM item_nodes JOIN page_documents USING (crawl_id, page_no), json_tree(node) tree
WHERE tree.parent IS NOT NULL AND NOT regexp_matches(tree.fullkey, '\]$|\[([3-9]|[0-9]{2,})\]')
GROUP BY key_path
