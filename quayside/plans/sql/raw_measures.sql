-- uses: typed_logistics, typed_ports, typed_trade, typed_routes
SELECT 'lpi_score' AS measure, lpi_score AS value FROM typed_logistics
UNION ALL SELECT 'max_depth', max_depth FROM typed_ports
UNION ALL SELECT 'congestion_index', congestion_index FROM typed_ports
UNION ALL SELECT 'annual_teu_millions', annual_teu_millions FROM typed_ports
UNION ALL SELECT 'trade_value_usd', trade_value_usd FROM typed_trade
UNION ALL SELECT 'total_transits', total_transits FROM canal_traffic
UNION ALL SELECT 'distance_km', distance_km FROM typed_routes
UNION ALL SELECT 'duration_minutes', duration_minutes FROM typed_routes
