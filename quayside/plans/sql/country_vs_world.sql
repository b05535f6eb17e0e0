-- uses: typed_logistics
WITH cells AS (
    SELECT * FROM (SELECT * FROM typed_logistics UNION ALL BY NAME SELECT NULL AS row_no)
    UNPIVOT INCLUDE NULLS (value FOR score IN (
        lpi_score, customs, infrastructure, logistics_quality, tracking_tracing, timeliness,
        international_shipments
    ))
)
SELECT score, first(value ORDER BY row_no) FILTER (iso3 = 'MAR') AS focus_value,
    avg(value) AS world_mean, focus_value - world_mean AS gap
FROM cells GROUP BY score
