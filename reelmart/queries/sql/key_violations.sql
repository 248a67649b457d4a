SELECT 'catalog' AS table_name, tconst AS key_value, count(*) AS row_count
FROM catalog_clean_merge GROUP BY tconst HAVING count(*) > 1
UNION ALL
SELECT 'list_rows', crawl_id || '/' || list_rank, count(*)
FROM staged_rows WHERE list_rank IS NOT NULL GROUP BY crawl_id, list_rank HAVING count(*) > 1
