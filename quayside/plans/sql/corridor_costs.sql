-- uses: clean_routes
SELECT country_iso, corridor, count(*) AS n_routes,
    count(*) FILTER (risk_level = 'High') AS high_risk_routes,
    coalesce(fsum(distance_km), 0) AS total_km,
    coalesce(fsum(cost_estimate_usd), 0) AS total_cost_usd,
    coalesce(fsum(co2_kg), 0) AS total_co2_kg,
    avg(speed_kmh) AS mean_speed_kmh
FROM clean_routes WHERE country_iso IS NOT NULL
GROUP BY country_iso, corridor
