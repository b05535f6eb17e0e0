SELECT country_iso,
    count(*) FILTER (risk_level = 'Low') AS n_low,
    count(*) FILTER (risk_level = 'Medium') AS n_medium,
    count(*) FILTER (risk_level = 'High') AS n_high,
    count(*) - n_low - n_medium - n_high AS n_other
FROM road_routes WHERE country_iso IS NOT NULL AND risk_level IS NOT NULL
GROUP BY country_iso
