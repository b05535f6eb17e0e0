-- uses: clean_trade
SELECT year, reporter, partner,
    coalesce(e.trade_value_usd, 0) AS export_val, coalesce(i.trade_value_usd, 0) AS import_val,
    round_even(export_val - import_val, 0) AS trade_balance,
    round_even(import_val / (export_val + import_val + 1) * 1000, 0) / 1000 AS dependency_ratio
FROM (SELECT * FROM clean_trade WHERE flow = 'Export') e
FULL JOIN (SELECT * FROM clean_trade WHERE flow = 'Import') i USING (year, reporter, partner)
WHERE reporter IS NOT NULL AND partner IS NOT NULL
