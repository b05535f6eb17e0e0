-- uses: dated_canal
SELECT m.*, c.row_no AS matched_row_no, c.date AS matched_date, c.total_transits
FROM canal_markers m
LEFT JOIN dated_canal c ON c.waterway_id = m.waterway_id AND c.date >= m.marker_date
QUALIFY row_number() OVER (PARTITION BY marker_id ORDER BY c.row_no) = 1
