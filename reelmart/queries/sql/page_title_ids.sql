SELECT crawl_id, page_no, row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY id) AS hit_no,
       value ->> '$' AS tconst
FROM page_members
WHERE type = 'VARCHAR' AND regexp_full_match(value ->> '$', 'tt[0-9]+')
