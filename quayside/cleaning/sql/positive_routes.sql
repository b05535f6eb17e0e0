-- uses: typed_routes
SELECT * FROM typed_routes
WHERE distance_km > 0 OR NOT EXISTS (SELECT 1 FROM typed_routes WHERE distance_km <= 0)
