-- uses: typed_logistics, typed_ports, typed_trade, typed_canal, typed_routes
WITH counts AS (
    SELECT 'logistics_index' AS table_name, count(*) AS n_rows,
        count(*) FILTER (lpi_score NOT BETWEEN 1 AND 5) AS lpi_score_range,
        count(*) FILTER (customs NOT BETWEEN 1 AND 5) AS customs_range,
        count(*) FILTER (infrastructure NOT BETWEEN 1 AND 5) AS infrastructure_range,
        count(*) FILTER (logistics_quality NOT BETWEEN 1 AND 5) AS logistics_quality_range,
        count(*) FILTER (tracking_tracing NOT BETWEEN 1 AND 5) AS tracking_tracing_range,
        count(*) FILTER (timeliness NOT BETWEEN 1 AND 5) AS timeliness_range,
        count(*) FILTER (international_shipments NOT BETWEEN 1 AND 5)
            AS international_shipments_range
    FROM typed_logistics
    UNION ALL BY NAME
    SELECT 'ports' AS table_name, count(*) AS n_rows,
        count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180) AS coordinates,
        count(*) FILTER (max_depth IS NULL) AS depth_missing
    FROM typed_ports
    UNION ALL BY NAME
    SELECT 'trade_flows' AS table_name, count(*) AS n_rows,
        count(*) FILTER (trade_value_usd <= 0) AS value_not_positive,
        count(*) FILTER (year IS NULL OR year NOT BETWEEN 2021 AND 2024) AS year_outside,
        count(*) FILTER (reporter_iso = partner_iso) AS self_trade
    FROM typed_trade
    UNION ALL BY NAME
    SELECT 'canal_traffic' AS table_name, count(*) AS n_rows,
        count(*) FILTER (date IS NULL) AS date_invalid,
        count(*) FILTER (abs(northbound + southbound - total_transits) > 5) AS total_mismatch
    FROM typed_canal
    UNION ALL BY NAME
    SELECT 'road_routes' AS table_name, count(*) AS n_rows,
        count(*) FILTER (distance_km <= 0) AS distance_not_positive,
        count(*) FILTER (distance_km > 0 AND implausible) AS speed_implausible
    FROM typed_routes
)
SELECT table_name, rule, violations, 100 * violations / nullif(n_rows, 0) AS share_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME rule VALUE violations)
