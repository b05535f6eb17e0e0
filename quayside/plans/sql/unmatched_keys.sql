WITH used(table_name, column_name, value, missing_from) AS (
    SELECT 'ports', 'iso3', iso3, 'logistics_index' FROM ports
    UNION ALL SELECT 'trade_flows', 'reporter_iso', reporter_iso, 'logistics_index' FROM trade_flows
    UNION ALL SELECT 'trade_flows', 'partner_iso', partner_iso, 'logistics_index' FROM trade_flows
    UNION ALL SELECT 'road_routes', 'country_iso', country_iso, 'logistics_index' FROM road_routes
    UNION ALL SELECT 'road_routes', 'start_port', start_port, 'ports' FROM road_routes
    UNION ALL
    SELECT 'canal_markers', 'waterway_id', waterway_id::TEXT, 'canal_traffic' FROM canal_markers
), defined(missing_from, value) AS (
    SELECT 'logistics_index', iso3 FROM logistics_index
    UNION SELECT 'ports', port_name FROM ports
    UNION SELECT 'canal_traffic', waterway_id::TEXT FROM canal_traffic
)
SELECT used.*, count(*) AS n_rows
FROM used ANTI JOIN defined USING (missing_from, value)
WHERE value IS NOT NULL
GROUP BY ALL
