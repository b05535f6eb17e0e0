-- uses: typed_trade
SELECT (row_number() OVER (ORDER BY total DESC, partner))::INT AS position, partner,
    total / 1e9 AS exports_billion
FROM (
    SELECT partner, coalesce(fsum(trade_value_usd), 0) AS total FROM typed_trade
    WHERE reporter = 'Morocco' AND flow = 'Export' AND partner IS NOT NULL GROUP BY partner
)
QUALIFY position <= 5
