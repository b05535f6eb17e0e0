-- The raw trade flows, with non-finite values as nulls.
SELECT * REPLACE (if(isfinite(trade_value_usd), trade_value_usd, NULL) AS trade_value_usd)
FROM trade_flows
