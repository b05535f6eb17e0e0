-- uses: dated_canal, disruptions
SELECT waterway_id, marker_date, label,
    first(date ORDER BY row_no) FILTER (date >= marker_date) AS matched_date,
    first(total_transits ORDER BY row_no) FILTER (date >= marker_date) AS total_transits
FROM (SELECT *, unnest((SELECT list(d) FROM disruptions d), recursive := true) FROM dated_canal)
GROUP BY ALL
