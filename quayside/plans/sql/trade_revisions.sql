-- uses: screened_trade
SELECT year, reporter, partner, flow, count(*) AS n_reports,
    first(trade_value_usd ORDER BY row_no) AS kept_usd,
    last(trade_value_usd ORDER BY row_no) AS latest_usd,
    latest_usd - kept_usd AS difference_usd
FROM screened_trade WHERE reason IS NULL
GROUP BY year, reporter, partner, flow
HAVING kept_usd IS DISTINCT FROM latest_usd
