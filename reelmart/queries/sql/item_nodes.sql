WITH edges AS (
    SELECT crawl_id, page_no, unnest(elements) AS edge, unnest(range(len(elements))) AS edge_no
    FROM (SELECT *, json_extract(connection, '$.edges[*]') AS elements FROM found_connections)
), nodes AS (
    SELECT *, IF(json_type(edge, '$.node') = 'OBJECT', json_extract(edge, '$.node'), edge) AS node
    FROM edges WHERE json_type(edge) = 'OBJECT'
), titled AS (
    SELECT *, IF(json_type(node, '$.title') = 'OBJECT', json_extract(node, '$.title'), node) AS body
    FROM nodes
)
SELECT titled.*, tree.value ->> '$' AS tconst
FROM titled, json_tree(body) tree
WHERE tree.type = 'VARCHAR' AND regexp_full_match(tree.value ->> '$', 'tt[0-9]+')
QUALIFY 1 = row_number() OVER (
    PARTITION BY crawl_id, page_no, edge_no ORDER BY tree.fullkey <> '$.id', tree.id)
