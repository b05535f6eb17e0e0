-- uses: valued_flows
SELECT reporter,
    (row_number() OVER (PARTITION BY reporter ORDER BY exports_usd DESC, partner))::INT AS position,
    partner, exports_usd, exports_usd / sum(exports_usd) OVER (PARTITION BY reporter) AS share
FROM (
    SELECT reporter, partner, fsum(trade_value_usd) AS exports_usd
    FROM valued_flows WHERE flow = 'Export' GROUP BY ALL
)
QUALIFY position <= 5
