SELECT crawl_id, list_rank, tconst, page_no, title, average_rating, num_votes FROM collected_items
