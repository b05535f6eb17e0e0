-- uses: typed_logistics, typed_ports, clean_canal_traffic, positive_routes
WITH cells(table_name, row_no, rule, column_name, reported, repaired) AS (
    SELECT 'logistics_index', row_no, 'clamped', name, value, least(greatest(value, 1), 5)
    FROM (UNPIVOT typed_logistics ON COLUMNS(* EXCLUDE (row_no, country, iso3, rank)))
    UNION ALL
    SELECT 'ports', row_no, 'median', 'max_depth', max_depth,
        coalesce(max_depth, (SELECT median(max_depth) FROM typed_ports))
    FROM typed_ports
    UNION ALL
    SELECT 'canal_traffic', row_no, 'reconciled', 'total_transits', raw.total_transits,
        clean.total_transits
    FROM canal_traffic raw JOIN clean_canal_traffic clean USING (row_no)
    UNION ALL
    SELECT 'road_routes', row_no, 'typical_speed', 'duration_minutes', duration_minutes,
        round_even(distance_km / 70 * 60, 0)
    FROM positive_routes WHERE implausible
)
SELECT * FROM cells WHERE reported IS DISTINCT FROM repaired
