-- uses: clean_canal_traffic
SELECT row_no, waterway_id, date, total_transits, event_flag,
    (total_transits - avg(total_transits) OVER waterway)
        / nullif(stddev_pop(total_transits) OVER waterway, 0) AS z_score
FROM clean_canal_traffic
WINDOW waterway AS (PARTITION BY waterway_id)
QUALIFY abs(z_score) > 3
