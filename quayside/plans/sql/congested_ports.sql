-- uses: typed_ports
SELECT (row_number() OVER (ORDER BY congestion_index DESC, row_no))::INT AS position,
    row_no, replace(port_name, 'Port of ', '') AS label, congestion_index
FROM typed_ports WHERE congestion_index > 0.6
QUALIFY position <= 6
