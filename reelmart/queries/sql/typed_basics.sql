SELECT line_no AS basics_line_no, tconst, $text(title_type) AS title_type,
       $text(primary_title) AS primary_title, $text(original_title) AS original_title,
       $whole(is_adult) AS is_adult, $whole(start_year) AS start_year, $whole(end_year) AS end_year,
       $whole(runtime_minutes) AS runtime_minutes, $text(genres) AS genres
FROM title_basics
WHERE $text(tconst) IS NOT NULL
