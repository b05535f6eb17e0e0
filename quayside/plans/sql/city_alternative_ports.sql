-- uses: road_legs, route_port_risk
WITH alternatives AS (
    SELECT leg.*, risk_score FROM road_legs leg JOIN route_port_risk USING (row_no)
    WHERE choice > 1 AND leg.risk_level IS DISTINCT FROM 'High' AND risk_score <= 0.5
    QUALIFY choice = min(choice) OVER (PARTITION BY leg.destination_city)
)
SELECT destination_city, m.start_port AS main_port, m.distance_km AS main_km,
    a.start_port AS alt_port, a.distance_km AS alt_km, a.risk_score AS alt_risk_score,
    a.distance_km - m.distance_km AS extra_km,
    a.cost_estimate_usd - m.cost_estimate_usd AS extra_cost_usd
FROM road_legs m LEFT JOIN alternatives a USING (destination_city)
WHERE m.choice = 1
