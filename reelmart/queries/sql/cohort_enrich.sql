SELECT *, $decade(start_year) AS decade
FROM (
    SELECT crawl_id, list_rank, tconst,
           IF(l.title <> '', l.title, coalesce(c.primary_title, '')) AS title,
           coalesce(c.title_type, l.title_type) AS title_type,
           coalesce(c.start_year, l.release_year) AS start_year,
           coalesce(c.runtime_minutes, l.runtime_minutes) AS runtime_minutes,
           coalesce(c.genres, l.genres) AS genres,
           coalesce(l.average_rating, c.average_rating) AS average_rating,
           coalesce(l.num_votes, c.num_votes) AS num_votes, title_url
    FROM list_clean l LEFT JOIN unique_titles c USING (tconst)
)
