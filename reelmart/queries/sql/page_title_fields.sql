SELECT crawl_id, page_no, edge_no, tconst,
       IF(json_type(body, '$.titleText.text') = 'VARCHAR', body ->> '$.titleText.text', '')
           AS title,
       IF(json_type(body, '$.titleType.text') = 'VARCHAR', body ->> '$.titleType.text', '')
           AS title_type,
       CASE WHEN json_type(body, '$.releaseYear.year') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.releaseYear.year' AS BIGINT) END AS release_year,
       CASE WHEN json_type(body, '$.runtime.seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(round_even((body ->> '$.runtime.seconds')::DOUBLE / 60, 0) AS BIGINT)
       END AS runtime_minutes,
       coalesce(array_to_string(
           [name ->> '$' FOR name IN json_extract(body, '$.titleGenres.genres[*].genre.text')
            IF json_type(name) = 'VARCHAR'], ','), '') AS genres,
       CASE WHEN json_type(body, '$.ratingsSummary.aggregateRating')
                 IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> '$.ratingsSummary.aggregateRating')::DOUBLE END AS average_rating,
       CASE WHEN json_type(body, '$.ratingsSummary.voteCount') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.ratingsSummary.voteCount' AS BIGINT) END AS num_votes
FROM item_nodes
