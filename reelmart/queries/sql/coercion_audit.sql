WITH cells AS (
    SELECT 'title_basics' AS table_name, column_name, $text(cell) AS text
    FROM title_basics UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (is_adult, start_year, end_year, runtime_minutes))
    UNION ALL
    SELECT 'title_ratings', column_name, $text(cell)
    FROM title_ratings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (average_rating, num_votes))
    UNION ALL
    SELECT 'list_rows', column_name, nullif(cell, '')
    FROM list_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        list_rank, release_year, runtime_minutes, average_rating, num_votes))
), parsed AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, text) AS frequency,
           IF(column_name = 'average_rating', $number(text), $whole(text)) AS number
    FROM cells
), names AS (
    SELECT 'title_basics' AS table_name,
           unnest(['is_adult', 'start_year', 'end_year', 'runtime_minutes']) AS column_name
    UNION ALL
    SELECT 'title_ratings', unnest(['average_rating', 'num_votes'])
    UNION ALL
    SELECT 'list_rows',
           unnest(['list_rank', 'release_year', 'runtime_minutes', 'average_rating', 'num_votes'])
)
SELECT table_name, column_name, count(frequency) - count(text) AS missing_count,
       count(number) AS parsed_count, count(text) - count(number) AS rejected_count,
       min(number) AS min_value, max(number) AS max_value,
       first(text ORDER BY frequency DESC, text) FILTER (text IS NOT NULL AND number IS NULL)
           AS top_rejected
FROM names LEFT JOIN parsed USING (table_name, column_name)
GROUP BY table_name, column_name
