SELECT crawl_id, page_no, member_path AS found_path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS value_type,
       IF(type = 'VARCHAR', value ->> '$', NULL) AS text_value
FROM page_members
WHERE key IN ('message', 'code') AND type <> 'NULL' AND value::VARCHAR <> '""'
QUALIFY row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY id) = 1
