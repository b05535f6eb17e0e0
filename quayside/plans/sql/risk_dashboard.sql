-- uses: logistics_summary, dated_canal, congested_ports, top_partners, riskiest_ports
WITH traffic AS (
    SELECT avg(total_transits) FILTER (event_flag = 'Normal') AS normal,
        avg(total_transits) FILTER (event_flag IS DISTINCT FROM 'Normal') AS crisis
    FROM dated_canal
)
SELECT 'lpi' AS panel, 1 AS position, 'Maroc' AS label, focus_score AS value FROM logistics_summary
UNION ALL SELECT 'lpi', 2, 'Monde avg', mean_score FROM logistics_summary
UNION ALL SELECT 'canal', 1, 'Normal', normal FROM traffic
UNION ALL SELECT 'canal', 2, 'En crise', crisis FROM traffic
UNION ALL SELECT 'canal', 3, 'Impact', (normal - crisis) / nullif(normal, 0) * 100 FROM traffic
UNION ALL SELECT 'congestion', position, label, congestion_index FROM congested_ports
UNION ALL SELECT 'partners', position, partner, exports_billion FROM top_partners
UNION ALL SELECT 'risk', position, label, risk_score FROM riskiest_ports
