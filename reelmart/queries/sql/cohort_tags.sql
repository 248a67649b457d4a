SELECT *, unnest($known_tags(genres)) AS genre FROM cohorts
