WITH first_pages AS (
    SELECT crawl_id, min(page_no) AS page_no FROM api_pages GROUP BY crawl_id
), first_nodes AS (
    SELECT crawl_id, arg_min(node, edge_no)::JSON AS node
    FROM item_nodes JOIN first_pages USING (crawl_id, page_no)
    GROUP BY crawl_id
), paths AS (
    SELECT crawl_id, list_sort(list(DISTINCT replace(tree.fullkey[3:], '"', ''))) AS key_paths
    FROM first_nodes, json_tree(node) tree
    WHERE tree.parent IS NOT NULL AND NOT regexp_matches(tree.fullkey, '\]$|\[([3-9]|[0-9]{2,})\]')
    GROUP BY crawl_id
)
SELECT crawl_id, page_no, coalesce(key_paths, []) AS key_paths
FROM first_pages LEFT JOIN paths USING (crawl_id)
