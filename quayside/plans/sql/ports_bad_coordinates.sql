-- uses: typed_ports
SELECT row_no, port_name, country, latitude, longitude,
    if(abs(latitude) > 90, if(abs(longitude) > 180, 'both', 'latitude'), 'longitude') AS problem
FROM typed_ports
WHERE abs(latitude) > 90 OR abs(longitude) > 180
