SELECT * FROM decade_genre_summary
WHERE title_count >= 20
QUALIFY 1 = row_number() OVER (
    PARTITION BY decade ORDER BY mean_rating DESC, title_count DESC, genre)
