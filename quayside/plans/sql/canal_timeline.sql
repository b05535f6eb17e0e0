-- uses: dated_canal, disruptions
SELECT row_no, waterway_id, date, total_transits, label AS marker,
    max(total_transits) OVER (PARTITION BY waterway_id) AS peak_transits
FROM dated_canal LEFT JOIN disruptions ON date = marker_date
