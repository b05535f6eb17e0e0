-- uses: valued_flows, clean_ports
SELECT year, reporter, count(*) AS n_partners, fsum(trade_value_usd) AS imports_usd,
    max(trade_value_usd) / imports_usd AS top_share,
    coalesce(fsum(trade_value_usd) FILTER (risk IS NOT NULL), 0) / imports_usd AS covered_share,
    fsum(trade_value_usd * risk) / fsum(trade_value_usd) FILTER (risk IS NOT NULL) AS exposure
FROM valued_flows
LEFT JOIN (SELECT iso3, avg(risk_score) AS risk FROM clean_ports GROUP BY iso3) ON iso3 = partner_iso
WHERE flow = 'Import'
GROUP BY year, reporter
