-- uses: positive_routes
WITH repaired AS (
    SELECT * EXCLUDE (implausible) REPLACE (
        if(implausible, round_even(distance_km / 70 * 60, 0), duration_minutes) AS duration_minutes
    )
    FROM positive_routes
    QUALIFY row_no = min(row_no) OVER (PARTITION BY start_port, destination_city)
)
SELECT *,
    round_even(distance_km / (nullif(duration_minutes, 0) / 60) * 10, 0) / 10 AS speed_kmh,
    round_even(duration_minutes / 60 * 100, 0) / 100 AS duration_hours,
    round_even(distance_km * 2.1, 0) AS cost_estimate_usd,
    round_even(distance_km * 0.062 * 10, 0) / 10 AS co2_kg,
    CASE
        WHEN distance_km < 100 THEN 'Court (<100km)'
        WHEN distance_km < 500 THEN 'Moyen (100-500km)'
        ELSE 'Long (>500km)'
    END AS corridor
FROM repaired
