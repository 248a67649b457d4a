SELECT * FROM decade_genre_summary
QUALIFY 1 = row_number() OVER (
    PARTITION BY decade ORDER BY title_count DESC, mean_rating DESC, genre)
