WITH cells AS (
    SELECT 'title_basics' AS table_name, column_name, text
    FROM title_basics UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'title_ratings', column_name, text
    FROM title_ratings UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
), names AS (
    SELECT 'title_basics' AS table_name,
           unnest(['tconst', 'title_type', 'primary_title', 'original_title', 'is_adult',
                   'start_year', 'end_year', 'runtime_minutes', 'genres']) AS column_name
    UNION ALL
    SELECT 'title_ratings', unnest(['tconst', 'average_rating', 'num_votes'])
), counted AS (
    SELECT table_name, column_name, count(cells.column_name) AS row_count,
           count(cells.column_name) - count($text(text)) AS missing_count
    FROM names LEFT JOIN cells USING (table_name, column_name)
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, row_count, count(*) OVER (PARTITION BY table_name) AS column_count,
       missing_count,
       round_even(10000 * missing_count / nullif(row_count, 0), 0) / 100 AS missing_percent,
       row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, column_name)
           AS sort_position
FROM counted
