WITH lines AS (
    SELECT DISTINCT line_id, dump_date, regexp_replace(raw_line, '\r$', '') AS line
    FROM basics_lines
), classified AS (
    SELECT *, string_split(line, chr(9)) AS fields,
           CASE WHEN line IS NULL OR line = '' THEN 'blank'
                WHEN fields[1] = 'tconst' THEN 'header'
                WHEN len(fields) <> 9 THEN 'field_count'
                WHEN fields[1] IN ('', '\N') THEN 'no_id'
                ELSE 'ok' END AS status,
           IF(status = 'ok', fields, NULL) AS f
    FROM lines
), named AS (
    SELECT line_id, dump_date, status, f[1] AS tconst, f[2] AS title_type, f[3] AS primary_title,
           f[4] AS original_title, f[5] AS is_adult, f[6] AS start_year, f[7] AS end_year,
           f[8] AS runtime_minutes, f[9] AS genres
    FROM classified
)
SELECT line_id, dump_date, status, tconst, $text(title_type) AS title_type,
       $text(primary_title) AS primary_title, $text(original_title) AS original_title,
       $whole(is_adult) AS is_adult, $whole(start_year) AS start_year, $whole(end_year) AS end_year,
       $whole(runtime_minutes) AS runtime_minutes, $text(genres) AS genres
FROM named
