WITH RECURSIVE offers AS (
    SELECT dump_date, tconst, count(*) AS copies, dense_rank() OVER (ORDER BY dump_date) AS turn,
           list(dump_date) OVER (PARTITION BY tconst) AS offered_on,
           tconst IN (SELECT tconst FROM unique_titles) AS published
    FROM title_lines
    GROUP BY dump_date, tconst
), outcomes(turn, dump_date, batch_rows, clashing_ids, table_rows, accepted) AS (
    SELECT 0::BIGINT, NULL::DATE, 0::BIGINT, 0::BIGINT, count(*), []::DATE[] FROM unique_titles
    UNION ALL
    SELECT offers.turn, offers.dump_date, sum(copies),
           count(*) FILTER (published OR copies > 1 OR list_has_any(offered_on, accepted))
               AS clashes,
           table_rows + IF(clashes = 0, sum(copies), 0),
           IF(clashes = 0, list_append(accepted, offers.dump_date), accepted)
    FROM outcomes JOIN offers ON offers.turn = outcomes.turn + 1
    GROUP BY offers.turn, offers.dump_date, table_rows, accepted
)
SELECT dump_date, batch_rows, clashing_ids, clashing_ids = 0 AS appended, table_rows
FROM outcomes
WHERE turn > 0
