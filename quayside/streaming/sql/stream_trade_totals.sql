-- uses: typed_trade
SELECT year, reporter, count(*) AS n_rows,
    coalesce(fsum(trade_value_usd) FILTER (flow = 'Export'), 0) AS exports_usd,
    coalesce(fsum(trade_value_usd) FILTER (flow = 'Import'), 0) AS imports_usd
FROM typed_trade WHERE year IS NOT NULL AND reporter IS NOT NULL AND flow IN ('Export', 'Import')
GROUP BY year, reporter
