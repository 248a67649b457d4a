SELECT *, list_rank AS line_no FROM crawl_collect
