SELECT crawl_id, rows_before, count(tconst) AS rows_after, rows_before - rows_after AS dropped_rows,
       rows_after - count(title_type) AS null_title_type,
       rows_after - count(release_year) AS null_release_year,
       rows_after - count(runtime_minutes) AS null_runtime_minutes,
       rows_after - count(genres) AS null_genres,
       rows_after - count(average_rating) AS null_average_rating,
       rows_after - count(num_votes) AS null_num_votes,
       rows_after - count(title_url) AS null_title_url
FROM (SELECT crawl_id, count(*) AS rows_before FROM list_rows GROUP BY crawl_id)
LEFT JOIN list_clean USING (crawl_id)
GROUP BY crawl_id, rows_before
