WITH years AS (
    SELECT tconst, start_year, DATE '-infinity' AS known_on, 0 AS line_id FROM unique_titles
    UNION ALL
    SELECT tconst, start_year, dump_date, line_id FROM title_lines
), rebuilt AS (
    SELECT dump_date, tconst, $decade(start_year) AS decade
    FROM (SELECT DISTINCT dump_date FROM title_lines) JOIN years ON known_on <= dump_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY dump_date, tconst ORDER BY known_on DESC, line_id DESC)
)
SELECT dump_date, decade, count(*) AS title_count, avg(average_rating) AS mean_rating,
       avg(num_votes) AS mean_votes
FROM rebuilt JOIN first_ratings USING (tconst)
WHERE decade IS NOT NULL AND average_rating IS NOT NULL
GROUP BY dump_date, decade
