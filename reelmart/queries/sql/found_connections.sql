-- Of the candidates that lie inside no other, the search meets the last one first.
WITH candidates AS (
    SELECT owner.crawl_id, owner.page_no, owner.id, owner.fullkey, owner.member_path,
           owner.value AS connection
    FROM page_members edges JOIN page_members owner
      ON owner.crawl_id = edges.crawl_id AND owner.page_no = edges.page_no
     AND owner.id = edges.parent
    WHERE edges.key = 'edges' AND edges.type = 'ARRAY' AND starts_with(edges.fullkey, '$.data.')
)
SELECT * FROM candidates inside
WHERE NOT EXISTS (
    FROM candidates outside
    WHERE outside.crawl_id = inside.crawl_id AND outside.page_no = inside.page_no
      AND starts_with(inside.fullkey, outside.fullkey || '.'))
QUALIFY row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY id DESC) = 1
