-- uses: typed_logistics
SELECT count(*) AS n_rows, avg(lpi_score) AS mean_score,
    min(lpi_score) AS min_score, max(lpi_score) AS max_score,
    first(lpi_score ORDER BY row_no) FILTER (iso3 = 'MAR') AS focus_score,
    first(rank ORDER BY row_no) FILTER (iso3 = 'MAR') AS focus_rank
FROM typed_logistics
