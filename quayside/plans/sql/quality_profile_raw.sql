-- uses: typed_logistics, typed_ports, typed_trade, typed_routes
WITH records AS (
    SELECT 'logistics_index' AS table_name, [UNPACK(COLUMNS(* EXCLUDE (row_no))::TEXT)] AS cells
    FROM typed_logistics
    UNION ALL
    SELECT 'ports', [UNPACK(COLUMNS(* EXCLUDE (row_no))::TEXT)]
    FROM (
        SELECT typed.* REPLACE (ports.max_depth AS max_depth)
        FROM typed_ports typed JOIN ports USING (row_no)
    )
    UNION ALL
    SELECT 'trade_flows', [UNPACK(COLUMNS(* EXCLUDE (row_no))::TEXT)] FROM typed_trade
    UNION ALL
    SELECT 'canal_traffic', [UNPACK(COLUMNS(* EXCLUDE (row_no))::TEXT)] FROM canal_traffic
    UNION ALL
    SELECT 'road_routes', [UNPACK(COLUMNS(* EXCLUDE (row_no, implausible))::TEXT)] FROM typed_routes
)
SELECT table_name, count(cells) AS n_rows, n_columns,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    count(cells) - count(DISTINCT cells) AS duplicate_rows
FROM (
    VALUES ('logistics_index', 10), ('ports', 12), ('trade_flows', 7), ('canal_traffic', 6),
        ('road_routes', 6)
) widths(table_name, n_columns)
LEFT JOIN records USING (table_name)
GROUP BY table_name, n_columns
