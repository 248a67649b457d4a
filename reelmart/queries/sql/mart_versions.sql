-- The four catalog marts of each version of the titles, with the titles under no label as null.
WITH titles AS (
    SELECT 'merged' AS version, * FROM catalog_clean_merge
    UNION ALL BY NAME SELECT 'unique' AS version, * FROM unique_titles
    UNION ALL BY NAME
    SELECT 'refreshed' AS version, tconst, start_year, runtime_minutes, genres,
           ratings_upsert.average_rating, ratings_upsert.num_votes
    FROM catalog_upsert LEFT JOIN ratings_upsert USING (tconst)
), labelled AS (
    SELECT 'mart_stage1_genre_rating' AS table_name, titles.*,
           unnest(IF(average_rating NOTNULL AND len($tags(genres)) > 0, $tags(genres), [NULL])) AS label
    FROM titles
    UNION ALL
    SELECT 'mart_stage1_decade_rating', titles.*, $decade(start_year)::VARCHAR FROM titles
    UNION ALL
    SELECT 'mart_stage1_runtime_bins', titles.*, runtime_bin
    FROM titles LEFT JOIN runtime_bands ON runtime_minutes BETWEEN low AND least(high, 9999)
    UNION ALL
    SELECT 'mart_stage1_votes_bins', titles.*, votes_bin
    FROM titles LEFT JOIN vote_bands ON num_votes BETWEEN low AND high
    UNION ALL BY NAME
    SELECT DISTINCT 'mart_stage1_runtime_bins' AS table_name, version, runtime_bin AS label
    FROM titles JOIN runtime_bands ON average_rating + runtime_minutes NOTNULL
    UNION ALL BY NAME
    SELECT DISTINCT 'mart_stage1_votes_bins' AS table_name, version, votes_bin AS label
    FROM titles JOIN vote_bands ON average_rating + num_votes NOTNULL
)
SELECT version, table_name, IF(tconst NOTNULL AND average_rating IS NULL, NULL, label) AS label,
       tconst IS NULL OR average_rating NOTNULL AS rated, count(tconst) AS title_count,
       $mean(average_rating) AS mean_rating,
       avg(num_votes) FILTER (table_name <> 'mart_stage1_votes_bins') AS mean_votes
FROM labelled
GROUP BY 1, 2, 3, 4
