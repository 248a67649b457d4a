WITH everything AS (
    SELECT genre, row_number() OVER (ORDER BY $mean(average_rating) DESC, genre) AS rank_full
    FROM rated_tags GROUP BY genre HAVING count(*) >= 30
), well_voted AS (
    SELECT genre, row_number() OVER (ORDER BY $mean(average_rating) DESC, genre) AS rank_hc
    FROM rated_tags WHERE hc GROUP BY genre HAVING count(*) >= 30
)
SELECT genre, rank_full, rank_hc, abs(rank_full - rank_hc) AS rank_shift
FROM everything JOIN well_voted USING (genre)
WHERE rank_full <= 10 AND rank_hc <= 10
