-- uses: typed_trade
SELECT year, flow, coalesce(fsum(trade_value_usd), 0) / 1e12 AS total_trillion
FROM typed_trade WHERE year IS NOT NULL AND flow IN ('Export', 'Import')
GROUP BY year, flow
