-- uses: raw_measures
SELECT names.measure, count(value) AS n_values, count(raw.measure) - count(value) AS n_missing,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    median(value) AS median_value
FROM (
    VALUES ('lpi_score'), ('max_depth'), ('congestion_index'), ('annual_teu_millions'),
        ('trade_value_usd'), ('total_transits'), ('distance_km'), ('duration_minutes')
) names(measure)
LEFT JOIN raw_measures raw USING (measure)
GROUP BY names.measure
