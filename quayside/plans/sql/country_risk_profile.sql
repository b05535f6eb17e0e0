-- uses: clean_logistics_index, clean_ports, clean_trade, clean_routes
SELECT iso3, country, lpi_score, resilience_score,
    (SELECT count(*) FROM clean_ports p WHERE p.iso3 = c.iso3) AS n_ports,
    (SELECT avg(risk_score) FROM clean_ports p WHERE p.iso3 = c.iso3) AS mean_port_risk,
    (SELECT count(*) FROM clean_ports p WHERE p.iso3 = c.iso3 AND risk_category = 'Critique')
        AS critical_ports,
    (SELECT coalesce(fsum(trade_value_usd), 0) FROM clean_trade
        WHERE reporter_iso = c.iso3 AND flow = 'Export') AS exports_usd,
    (SELECT coalesce(fsum(trade_value_usd), 0) FROM clean_trade
        WHERE reporter_iso = c.iso3 AND flow = 'Import') AS imports_usd,
    (SELECT count(*) FROM clean_routes WHERE country_iso = c.iso3) AS n_routes,
    (SELECT count(*) FROM clean_routes WHERE country_iso = c.iso3 AND risk_level = 'High')
        AS high_risk_routes
FROM clean_logistics_index c WHERE iso3 IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY iso3)
