SELECT crawl_id, count(*) AS cohort_rows, count(*) - count(c.tconst) AS unmatched_titles,
       count(*) FILTER (l.release_year <> c.start_year) AS year_conflicts,
       count(*) FILTER (l.runtime_minutes <> c.runtime_minutes) AS runtime_conflicts,
       count(*) FILTER (len(l.tags) > 0 AND len(c.tags) > 0
                        AND NOT (list_has_all(l.tags, c.tags) AND list_has_all(c.tags, l.tags)))
           AS genre_conflicts,
       avg(abs(l.average_rating - c.average_rating)) AS mean_rating_gap
FROM (SELECT *, $known_tags(genres) AS tags FROM list_clean) l
LEFT JOIN (SELECT *, $known_tags(genres) AS tags FROM unique_titles) c ON l.tconst = c.tconst
GROUP BY crawl_id
