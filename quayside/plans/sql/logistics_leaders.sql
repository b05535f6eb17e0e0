-- uses: typed_logistics
SELECT (row_number() OVER (ORDER BY lpi_score DESC, row_no))::INT AS position,
    row_no, country, lpi_score, avg(lpi_score) OVER () AS world_mean,
    coalesce(country = 'Morocco', false) AS is_focus
FROM typed_logistics WHERE lpi_score IS NOT NULL
QUALIFY position <= 15
