-- The raw ports, with depths read as numbers and non-finite numbers as nulls.
SELECT row_no, port_name, country, iso3,
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(depth), depth, NULL) AS max_depth,
    anchorage, drydock, railway,
    if(isfinite(congestion_index), congestion_index, NULL) AS congestion_index,
    harbor_size,
    if(isfinite(annual_teu_millions), annual_teu_millions, NULL) AS annual_teu_millions
FROM (
    SELECT *, TRY_CAST(regexp_extract(
        max_depth, '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1
    ) AS DOUBLE) AS depth
    FROM ports
)
