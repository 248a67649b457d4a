WITH newest AS (
    SELECT crawl_id, max(page_no) + 1 AS next_page_no, arg_max(end_cursor, page_no) AS after_cursor
    FROM page_states GROUP BY crawl_id
)
SELECT crawl_id, next_page_no, after_cursor, limit_requested - rows_written AS rows_missing,
       coalesce(start_url, '') <> '' AS uses_start_url, coalesce(page_size, 50) AS page_size,
       IF(uses_start_url, NULL, coalesce(locale, 'zh-TW')) AS locale,
       IF(uses_start_url, NULL, coalesce(sort_by, 'POPULARITY')) AS sort_by,
       IF(uses_start_url, NULL, coalesce(sort_order, 'ASC')) AS sort_order,
       IF(uses_start_url, NULL, coalesce(min_rating, 8.0)) AS min_rating,
       IF(uses_start_url, NULL, coalesce(max_rating, 10.0)) AS max_rating
FROM crawl_audit JOIN newest USING (crawl_id) LEFT JOIN crawl_runs USING (crawl_id)
WHERE stop_reason = 'unfinished'
