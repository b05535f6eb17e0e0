-- uses: clean_routes, clean_ports
SELECT r.row_no, start_port, destination_city, distance_km, risk_level,
    p.row_no AS port_row_no, congestion_index, risk_score, risk_category
FROM clean_routes r LEFT JOIN clean_ports p ON port_name = start_port AND iso3 = country_iso
QUALIFY row_number() OVER (PARTITION BY r.row_no ORDER BY p.row_no) = 1
