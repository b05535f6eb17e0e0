-- uses: typed_ports
SELECT (row_number() OVER (ORDER BY risk_score DESC, row_no))::INT AS position, row_no,
    replace(port_name, 'Port of ', '') || ' (' || country || ')' AS label,
    risk_score, risk_score > 0.5 AS is_critical
FROM (
    SELECT *, round_even(
        ((1 - max_depth / nullif(max(max_depth) OVER (), 0)) * 0.4 + congestion_index * 0.6) * 1000, 0
    ) / 1000 AS risk_score
    FROM typed_ports
)
WHERE risk_score IS NOT NULL
QUALIFY position <= 8
