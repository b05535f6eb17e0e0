-- uses: clean_trade
SELECT * FROM clean_trade
WHERE reporter IS NOT NULL AND partner IS NOT NULL AND trade_value_usd IS NOT NULL
