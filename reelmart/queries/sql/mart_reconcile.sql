WITH recounted AS (
    SELECT table_name, coalesce(label, IF(rated, 'left out, rated', 'left out, unrated')) AS label,
           title_count, mean_rating
    FROM mart_versions
    WHERE version = 'unique'
), always AS (
    SELECT 'mart_stage1_' || mart AS table_name, unnest(['left out, rated', 'left out, unrated']) AS label
    FROM (VALUES ('genre_rating'), ('decade_rating'), ('runtime_bins'), ('votes_bins')) AS marts (mart)
), paired AS (
    SELECT table_name, label, coalesce(mart.title_count, 0) AS mart_count,
           mart.mean_rating AS mart_mean_rating, coalesce(recounted.title_count, 0) AS title_count,
           recounted.mean_rating
    FROM recounted FULL JOIN always USING (table_name, label)
    FULL JOIN (FROM mart_versions WHERE version = 'merged' AND label NOTNULL) AS mart
    USING (table_name, label)
)
SELECT paired.*, row_number() OVER (
           PARTITION BY table_name
           ORDER BY starts_with(label, 'left out, '), runtime_bands.sort_position,
                    vote_bands.sort_position,
                    IF(table_name = 'mart_stage1_decade_rating', try_cast(label AS BIGINT), 0), label
       ) AS sort_position
FROM paired
LEFT JOIN runtime_bands ON table_name = 'mart_stage1_runtime_bins' AND label = runtime_bin
LEFT JOIN vote_bands ON table_name = 'mart_stage1_votes_bins' AND label = votes_bin
