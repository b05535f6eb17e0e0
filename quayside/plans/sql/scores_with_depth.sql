-- uses: typed_logistics, typed_ports
SELECT row_no, iso3, lpi_score AS x, y
FROM typed_logistics
JOIN (SELECT iso3, favg(max_depth) AS y FROM typed_ports GROUP BY iso3) USING (iso3)
WHERE x IS NOT NULL AND y IS NOT NULL
