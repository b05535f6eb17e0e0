-- uses: typed_logistics
WITH cells AS (
    UNPIVOT typed_logistics
    ON customs, infrastructure, logistics_quality, tracking_tracing, timeliness
    INTO NAME dimension VALUE score
), observed AS (
    SELECT a.dimension AS dimension_a, b.dimension AS dimension_b, count(*) AS n,
        if(min(a.score) < max(a.score) AND min(b.score) < max(b.score), corr(a.score, b.score), NULL)
            AS r
    FROM cells a JOIN cells b USING (row_no)
    GROUP BY a.dimension, b.dimension
), dimensions AS (
    SELECT ['customs', 'infrastructure', 'logistics_quality', 'tracking_tracing', 'timeliness']
        AS names, unnest(names) AS dimension_a
)
SELECT dimension_a, dimension_b, coalesce(n, 0) AS n, r
FROM (SELECT dimension_a, unnest(names) AS dimension_b FROM dimensions)
LEFT JOIN observed USING (dimension_a, dimension_b)
