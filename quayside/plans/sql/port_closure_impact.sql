-- uses: road_legs
SELECT leg.start_port, count(*) AS cities_served,
    count(*) FILTER (leg.choice = 1) AS main_cities,
    main_cities - count(fallback.row_no) AS cut_off_cities,
    coalesce(fsum(fallback.distance_km - leg.distance_km), 0) AS extra_km,
    coalesce(fsum(fallback.cost_estimate_usd - leg.cost_estimate_usd), 0) AS extra_cost_usd
FROM road_legs leg
LEFT JOIN (SELECT * FROM road_legs WHERE choice = 2) fallback
    ON fallback.destination_city = leg.destination_city AND fallback.choice = leg.choice + 1
GROUP BY leg.start_port
