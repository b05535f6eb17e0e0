-- uses: typed_routes
SELECT count(*) AS n_rows, avg(distance_km) AS mean_distance_km,
    count(*) FILTER (risk_level = 'High') AS n_high, 100 * n_high / nullif(n_rows, 0) AS high_pct
FROM typed_routes
