-- uses: valued_flows
SELECT year, exporter, importer, exporter_usd, importer_usd, importer_usd - exporter_usd AS gap_usd,
    if(gap_usd IS NOT NULL, 'both', if(exporter_usd IS NULL, 'importer', 'exporter')) AS reported_by
FROM (
    SELECT year, reporter AS exporter, partner AS importer, trade_value_usd AS exporter_usd
    FROM valued_flows WHERE flow = 'Export'
)
FULL JOIN (
    SELECT year, partner AS exporter, reporter AS importer, trade_value_usd AS importer_usd
    FROM valued_flows WHERE flow = 'Import'
) USING (year, exporter, importer)
