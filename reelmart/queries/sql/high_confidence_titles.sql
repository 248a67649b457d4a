SELECT * FROM catalog_clean_merge WHERE num_votes >= 1000
