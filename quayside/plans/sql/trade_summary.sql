-- uses: typed_trade
SELECT count(*) AS n_rows, avg(trade_value_usd) / 1e9 AS mean_flow_billion,
    (
        SELECT reporter FROM typed_trade WHERE flow = 'Export' AND reporter IS NOT NULL
        GROUP BY reporter ORDER BY coalesce(fsum(trade_value_usd), 0) DESC, reporter LIMIT 1
    ) AS top_exporter
FROM typed_trade
