WITH starting AS (
    SELECT * EXCLUDE (average_rating, num_votes) FROM unique_titles
), latest AS (
    SELECT * EXCLUDE (dump_date, line_count) FROM stream_dump_ingest
), changed AS (
    SELECT * FROM latest EXCEPT SELECT * FROM starting
), merged AS (
    SELECT *, IF(tconst IN (SELECT tconst FROM starting), 'updated', 'inserted') AS change_type
    FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM starting ANTI JOIN changed USING (tconst)
)
SELECT * EXCLUDE (change_type), change_type FROM merged LEFT JOIN first_ratings USING (tconst)
