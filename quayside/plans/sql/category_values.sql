WITH cells(table_name, column_name, value, number) AS (
    SELECT 'ports', 'anchorage', anchorage, 0 FROM ports
    UNION ALL SELECT 'ports', 'drydock', drydock, 0 FROM ports
    UNION ALL SELECT 'ports', 'railway', railway, 0 FROM ports
    UNION ALL SELECT 'ports', 'harbor_size', harbor_size, 0 FROM ports
    UNION ALL SELECT 'trade_flows', 'year', year::TEXT, year FROM trade_flows
    UNION ALL SELECT 'trade_flows', 'flow', flow, 0 FROM trade_flows
    UNION ALL SELECT 'canal_traffic', 'event_flag', event_flag, 0 FROM canal_traffic
    UNION ALL SELECT 'road_routes', 'risk_level', risk_level, 0 FROM road_routes
), counts AS (
    SELECT *, count(*) AS n, sum(count(*)) OVER (PARTITION BY column_name) AS n_rows
    FROM cells GROUP BY table_name, column_name, value, number
)
SELECT table_name, column_name, value,
    (row_number() OVER (PARTITION BY column_name ORDER BY number, value))::INT AS position,
    n, 100 * n / n_rows AS share_pct
FROM counts WHERE value IS NOT NULL
