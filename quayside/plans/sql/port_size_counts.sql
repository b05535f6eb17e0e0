SELECT position, harbor_size, label, count(row_no) AS n_ports
FROM (
    VALUES (1, 'VL', 'Very Large'), (2, 'L', 'Large'), (3, 'M', 'Medium'), (4, 'S', 'Small')
) sizes(position, harbor_size, label)
LEFT JOIN ports USING (harbor_size)
GROUP BY ALL
