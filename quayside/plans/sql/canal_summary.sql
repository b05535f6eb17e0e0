-- uses: dated_canal
SELECT waterway_id, count(*) AS n_rows,
    avg(total_transits) FILTER (event_flag = 'Normal') AS normal_mean,
    avg(total_transits) FILTER (event_flag = 'Ever Given Blockage') AS blockage_mean,
    avg(total_transits) FILTER (event_flag = 'Houthi Crisis') AS houthi_mean
FROM dated_canal GROUP BY waterway_id
