-- uses: typed_trade
SELECT (row_number() OVER (ORDER BY total DESC, reporter))::INT AS position, reporter,
    total / 1e12 AS exports_trillion,
    printf('$%.2fT', round_even(exports_trillion * 100, 0) / 100) AS label
FROM (
    SELECT reporter, coalesce(fsum(trade_value_usd), 0) AS total FROM typed_trade
    WHERE year = 2023 AND flow = 'Export' AND reporter IS NOT NULL GROUP BY reporter
)
QUALIFY position <= 10
