-- The raw logistics index, with non-finite scores as nulls.
SELECT row_no, country, iso3, rank,
    if(isfinite(lpi_score), lpi_score, NULL) AS lpi_score,
    if(isfinite(customs), customs, NULL) AS customs,
    if(isfinite(infrastructure), infrastructure, NULL) AS infrastructure,
    if(isfinite(logistics_quality), logistics_quality, NULL) AS logistics_quality,
    if(isfinite(tracking_tracing), tracking_tracing, NULL) AS tracking_tracing,
    if(isfinite(timeliness), timeliness, NULL) AS timeliness,
    if(isfinite(international_shipments), international_shipments, NULL) AS international_shipments
FROM logistics_index
