-- uses: dated_canal
SELECT waterway_id, event_flag, count(*) AS n_rows, avg(total_transits) AS mean_transits,
    min(total_transits) AS min_transits, max(total_transits) AS max_transits,
    mean_transits - min_transits AS spread_below, max_transits - mean_transits AS spread_above
FROM dated_canal WHERE event_flag IS NOT NULL
GROUP BY waterway_id, event_flag
