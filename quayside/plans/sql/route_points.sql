-- uses: typed_routes
SELECT row_no, risk_level, distance_km, duration_minutes
FROM typed_routes WHERE risk_level IS NOT NULL
