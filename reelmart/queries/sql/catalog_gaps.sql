SELECT *,
       (title_type IS NULL)::INT + (primary_title IS NULL)::INT + (original_title IS NULL)::INT
       + (is_adult IS NULL)::INT + (start_year IS NULL)::INT + (end_year IS NULL)::INT
       + (runtime_minutes IS NULL)::INT + (genres IS NULL)::INT + (average_rating IS NULL)::INT
       + (num_votes IS NULL)::INT AS gaps
FROM typed_basics LEFT JOIN typed_ratings USING (tconst)
