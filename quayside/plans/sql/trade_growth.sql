-- uses: clean_trade
WITH totals AS (
    SELECT reporter, flow, year, fsum(trade_value_usd) AS total_usd FROM clean_trade
    WHERE flow IN ('Export', 'Import') AND reporter IS NOT NULL AND trade_value_usd IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, p.total_usd AS previous_usd, t.total_usd / p.total_usd - 1 AS growth
FROM totals t
LEFT JOIN totals p ON p.reporter = t.reporter AND p.flow = t.flow AND p.year = t.year - 1
