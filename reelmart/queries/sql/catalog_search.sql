SELECT row_number() OVER (ORDER BY num_votes DESC NULLS LAST, tconst) AS list_rank, tconst,
       primary_title AS title, title_type, start_year AS release_year, runtime_minutes, genres,
       average_rating, num_votes, 'https://titles.example/title/' || tconst || '/' AS title_url
FROM unique_titles
WHERE average_rating BETWEEN 8 AND 10
QUALIFY list_rank <= 1000
