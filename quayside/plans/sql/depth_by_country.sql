-- uses: typed_ports
SELECT (row_number() OVER (ORDER BY mean_depth NULLS LAST, country))::INT AS position, *
FROM (
    SELECT country, count(*) AS n_ports, avg(max_depth) AS mean_depth
    FROM typed_ports WHERE country IS NOT NULL
    GROUP BY country ORDER BY n_ports DESC, country LIMIT 8
)
