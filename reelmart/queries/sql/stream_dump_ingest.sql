SELECT * EXCLUDE (line_id, dump_date), dump_date, count(*) OVER (PARTITION BY tconst) AS line_count
FROM title_lines
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY dump_date DESC, line_id DESC) = 1
