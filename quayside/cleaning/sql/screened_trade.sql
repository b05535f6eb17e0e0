-- uses: typed_trade
-- Every raw trade row, with the first validity rule that it breaks.
SELECT *, CASE
    WHEN trade_value_usd <= 0 THEN 'value'
    WHEN trade_value_usd IS NULL AND (SELECT min(trade_value_usd) FROM typed_trade) <= 0 THEN 'value'
    WHEN year IS NULL OR year NOT BETWEEN 2021 AND 2024 THEN 'year'
    WHEN reporter_iso = partner_iso THEN 'self_trade'
END AS reason
FROM typed_trade
