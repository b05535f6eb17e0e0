-- uses: clean_routes
SELECT *, row_number() OVER (PARTITION BY destination_city ORDER BY distance_km, row_no) AS choice
FROM clean_routes
WHERE start_port IS NOT NULL AND destination_city IS NOT NULL AND distance_km IS NOT NULL
