SELECT *, unnest($tags(genres)) AS genre FROM catalog_rows WHERE average_rating IS NOT NULL
