-- uses: typed_ports
WITH filled AS (
    SELECT * REPLACE (
        coalesce(max_depth, (SELECT median(max_depth) FROM typed_ports)) AS max_depth,
        if(regexp_full_match(anchorage, '[\s\pZ]*Yes[\s\pZ]*'), 1, 0) AS anchorage,
        if(regexp_full_match(drydock, '[\s\pZ]*Yes[\s\pZ]*'), 1, 0) AS drydock,
        if(regexp_full_match(railway, '[\s\pZ]*Yes[\s\pZ]*'), 1, 0) AS railway
    )
    FROM typed_ports
    QUALIFY row_no = min(row_no) OVER (PARTITION BY port_name, country)
), scaled AS (
    SELECT *, max_depth / nullif((SELECT max(max_depth) FROM typed_ports), 0) AS depth_share
    FROM filled
)
SELECT * EXCLUDE (depth_share),
    round_even(((1 - depth_share) * 0.40 + congestion_index * 0.60) * 1000, 0) / 1000 AS risk_score,
    CASE
        WHEN risk_score <= 0 THEN NULL
        WHEN risk_score <= 0.3 THEN 'Faible'
        WHEN risk_score <= 0.5 THEN 'Modéré'
        WHEN risk_score <= 0.7 THEN 'Élevé'
        WHEN risk_score <= 1.01 THEN 'Critique'
    END AS risk_category,
    round_even(
        (depth_share * 0.5 + anchorage::DOUBLE * 0.2 + drydock::DOUBLE * 0.15
            + railway::DOUBLE * 0.15) * 1000, 0
    ) / 1000 AS infrastructure_score
FROM scaled
