-- uses: screened_trade
WITH kept AS (
    SELECT * EXCLUDE (reason) FROM screened_trade WHERE reason IS NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY year, reporter, partner, flow)
), pairs AS (
    SELECT year, reporter, partner,
        coalesce(sum(trade_value_usd) FILTER (flow = 'Export'), 0) AS exports,
        coalesce(sum(trade_value_usd) FILTER (flow = 'Import'), 0) AS imports
    FROM kept WHERE flow IN ('Export', 'Import') GROUP BY ALL
)
SELECT kept.*,
    round_even(trade_value_usd / 1e9 * 1000, 0) / 1000 AS trade_value_billion,
    CASE
        WHEN trade_value_usd <= 1e9 THEN 'Faible'
        WHEN trade_value_usd <= 1e10 THEN 'Modéré'
        WHEN trade_value_usd <= 5e10 THEN 'Fort'
        WHEN trade_value_usd > 5e10 THEN 'Très fort'
    END AS trade_intensity,
    round_even(exports - imports, 0) AS trade_balance,
    round_even(imports / (exports + imports + 1) * 1000, 0) / 1000 AS dependency_ratio
FROM kept LEFT JOIN pairs USING (year, reporter, partner)
