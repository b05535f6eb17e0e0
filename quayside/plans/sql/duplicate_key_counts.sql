-- uses: typed_logistics, typed_ports, typed_trade, typed_routes
WITH per_key AS (
    SELECT 'logistics_index' AS table_name, count(*) AS n, count(DISTINCT t) AS versions
    FROM (SELECT * EXCLUDE (row_no) FROM typed_logistics) t GROUP BY country, iso3
    UNION ALL
    SELECT 'ports', count(*), count(DISTINCT t)
    FROM (
        SELECT typed.* EXCLUDE (row_no) REPLACE (ports.max_depth AS max_depth)
        FROM typed_ports typed JOIN ports USING (row_no)
    ) t GROUP BY port_name, country
    UNION ALL
    SELECT 'trade_flows', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (row_no) FROM typed_trade) t GROUP BY year, reporter, partner, flow
    UNION ALL
    SELECT 'road_routes', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (row_no) FROM typed_routes) t GROUP BY start_port, destination_city
)
SELECT table_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(n) AS n_keys,
    n_rows - n_keys AS duplicates,
    count(*) FILTER (versions > 1) AS conflicting_keys,
    coalesce(max(n), 0) AS most_repeats
FROM (VALUES ('logistics_index'), ('ports'), ('trade_flows'), ('road_routes')) names(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
