WITH stripped AS (
    SELECT * REPLACE ($strip(tconst) AS tconst), list_rank AS old_rank FROM staged_rows
), kept AS (
    SELECT * FROM stripped
    WHERE regexp_full_match(tconst, 'tt[0-9]+')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY crawl_id, tconst ORDER BY old_rank NULLS LAST, line_no)
)
SELECT crawl_id,
       row_number() OVER (PARTITION BY crawl_id ORDER BY old_rank NULLS LAST, tconst) AS list_rank,
       tconst, coalesce($strip(title), '') AS title, nullif(title_type, '') AS title_type,
       release_year, runtime_minutes, nullif(genres, '') AS genres, average_rating, num_votes,
       nullif(title_url, '') AS title_url
FROM kept
