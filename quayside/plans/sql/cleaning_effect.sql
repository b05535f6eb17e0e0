-- uses: raw_measures, clean_logistics_index, clean_ports, clean_trade, clean_canal_traffic, clean_routes
WITH staged AS (
    SELECT measure, 'raw' AS stage, value FROM raw_measures
    UNION ALL SELECT 'lpi_score', 'clean', lpi_score FROM clean_logistics_index
    UNION ALL SELECT 'congestion_index', 'clean', congestion_index FROM clean_ports
    UNION ALL SELECT 'trade_value_usd', 'clean', trade_value_usd FROM clean_trade
    UNION ALL SELECT 'total_transits', 'clean', total_transits FROM clean_canal_traffic
    UNION ALL SELECT 'distance_km', 'clean', distance_km FROM clean_routes
), wanted AS (
    SELECT measure, unnest(['raw', 'clean']) AS stage
    FROM (
        VALUES ('lpi_score'), ('congestion_index'), ('trade_value_usd'), ('total_transits'),
            ('distance_km')
    ) names(measure)
)
SELECT wanted.measure, wanted.stage, count(staged.stage) AS n_rows, count(value) AS n_values,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM wanted LEFT JOIN staged USING (measure, stage)
GROUP BY ALL
