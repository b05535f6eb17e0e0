-- uses: typed_routes, clean_ports
SELECT * FROM (
    SELECT r.row_no, start_port, destination_city, risk_level, risk_score AS port_risk_score,
        CASE
            WHEN risk_level = 'High' THEN if(risk_category = 'Critique', 'both', 'route')
            WHEN risk_category = 'Critique' THEN 'port'
        END AS reason
    FROM typed_routes r LEFT JOIN clean_ports p ON port_name = start_port AND iso3 = country_iso
    WHERE distance_km > 0
    QUALIFY row_number() OVER (PARTITION BY r.row_no ORDER BY p.row_no) = 1
)
WHERE reason IS NOT NULL
