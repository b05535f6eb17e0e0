-- uses: dated_canal
SELECT waterway_id,
    avg(total_transits) FILTER (event_flag = 'Normal') AS normal_mean,
    avg(total_transits) FILTER (event_flag IS DISTINCT FROM 'Normal') AS crisis_mean,
    (normal_mean - crisis_mean) / nullif(normal_mean, 0) * 100 AS impact_pct
FROM dated_canal GROUP BY waterway_id
