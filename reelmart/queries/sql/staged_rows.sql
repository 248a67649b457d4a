SELECT crawl_id, line_no, $whole(list_rank) AS list_rank, tconst, title, title_type,
       $whole(release_year) AS release_year, $whole(runtime_minutes) AS runtime_minutes, genres,
       $number(average_rating) AS average_rating, $whole(num_votes) AS num_votes, title_url
FROM list_rows
