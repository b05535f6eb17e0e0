-- uses: typed_ports
WITH points AS (
    SELECT row_no, annual_teu_millions AS x, congestion_index AS y FROM typed_ports
    WHERE x IS NOT NULL AND y IS NOT NULL
), named AS (
    SELECT row_no, replace(port_name, 'Port of ', '') AS label FROM typed_ports
    WHERE congestion_index IS NOT NULL ORDER BY congestion_index DESC, row_no LIMIT 5
)
SELECT row_no, x AS annual_teu_millions, y AS congestion_index, label,
    (SELECT if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) FROM points) AS r
FROM points LEFT JOIN named USING (row_no)
