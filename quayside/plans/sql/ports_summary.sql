-- uses: typed_ports
SELECT count(*) AS n_rows, avg(congestion_index) AS mean_congestion,
    count(*) FILTER (congestion_index > 0.6) AS n_congested, avg(max_depth) AS mean_depth
FROM typed_ports
