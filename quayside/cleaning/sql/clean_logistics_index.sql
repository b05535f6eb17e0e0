-- uses: typed_logistics
WITH clamped AS (
    SELECT row_no, country, iso3, rank,
        if(lpi_score < 1, 1, if(lpi_score > 5, 5, lpi_score)) AS lpi_score,
        if(customs < 1, 1, if(customs > 5, 5, customs)) AS customs,
        if(infrastructure < 1, 1, if(infrastructure > 5, 5, infrastructure)) AS infrastructure,
        if(logistics_quality < 1, 1, if(logistics_quality > 5, 5, logistics_quality))
            AS logistics_quality,
        if(tracking_tracing < 1, 1, if(tracking_tracing > 5, 5, tracking_tracing))
            AS tracking_tracing,
        if(timeliness < 1, 1, if(timeliness > 5, 5, timeliness)) AS timeliness,
        if(international_shipments < 1, 1, if(international_shipments > 5, 5, international_shipments))
            AS international_shipments
    FROM typed_logistics
)
SELECT *,
    CASE
        WHEN lpi_score <= 2.5 THEN 'Très faible'
        WHEN lpi_score <= 3 THEN 'Faible'
        WHEN lpi_score <= 3.5 THEN 'Moyen'
        WHEN lpi_score <= 4 THEN 'Bon'
        WHEN lpi_score > 4 THEN 'Excellent'
    END AS lpi_category,
    round_even(
        (infrastructure * 0.30 + logistics_quality * 0.25 + timeliness * 0.25 + customs * 0.20)
        * 1000, 0
    ) / 1000 AS resilience_score,
    if(lpi_score >= (SELECT favg(lpi_score) FROM clamped), 1, 0) AS above_world_avg
FROM clamped
QUALIFY row_no = min(row_no) OVER (PARTITION BY country, iso3)
