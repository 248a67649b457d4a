WITH cases AS (
    SELECT join_type, unnest([0, 1, 2, 3])::BIGINT AS max_missing_fields
    FROM (VALUES ('left'), ('inner')) AS kinds(join_type)
), counted AS (
    SELECT *,
           (SELECT count(*) FROM typed_basics) AS rows_after_clean_basics,
           (SELECT count(*) FROM typed_ratings) AS rows_after_clean_ratings,
           (SELECT count(*) FROM typed_ratings ANTI JOIN typed_basics USING (tconst))
               AS unmatched_ratings,
           (SELECT count(*) FROM catalog_gaps
            WHERE join_type = 'left' OR ratings_line_no IS NOT NULL) AS rows_joined,
           (SELECT count(*) FROM catalog_gaps
            WHERE (join_type = 'left' OR ratings_line_no IS NOT NULL)
              AND max_missing_fields > 0 AND gaps > max_missing_fields) AS rows_dropped
    FROM cases
)
SELECT *, rows_joined - rows_dropped AS rows_after_merge FROM counted
