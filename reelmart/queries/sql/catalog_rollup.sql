SELECT CASE grouping(title_type, decade)
           WHEN 0 THEN 'type_decade' WHEN 1 THEN 'type' WHEN 2 THEN 'decade' ELSE 'total'
       END AS group_level,
       title_type, decade, count(*) AS row_count, count(average_rating) AS rated_count,
       count(*) FILTER (hc) AS hc_count, avg(average_rating) AS mean_rating_full,
       avg(hc_rating) AS mean_rating_hc
FROM catalog_rows
GROUP BY CUBE (title_type, decade)
HAVING count(*) > 0
