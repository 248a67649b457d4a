SELECT crawl_id, list_rank, tconst, title, title_type, release_year, runtime_minutes, genres,
       average_rating, num_votes, 'https://titles.example/title/' || tconst || '/' AS title_url
FROM collected_items
