-- The raw routes, with non-finite numbers as nulls, and whether the duration is implausible.
SELECT *, coalesce(CASE
    WHEN duration_minutes = 0 THEN distance_km IS NOT NULL
    ELSE round_even(distance_km / (duration_minutes / 60) * 10, 0) / 10 NOT BETWEEN 10 AND 150
END, false) AS implausible
FROM (
    SELECT * REPLACE (
        if(isfinite(distance_km), distance_km, NULL) AS distance_km,
        if(isfinite(duration_minutes), duration_minutes, NULL) AS duration_minutes
    )
    FROM road_routes
)
