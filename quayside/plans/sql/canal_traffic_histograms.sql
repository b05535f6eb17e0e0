-- uses: dated_canal
WITH bins AS (
    SELECT waterway_id, if(min(total_transits) = max(total_transits), 0.5, 0)::DOUBLE AS pad,
        min(total_transits) - pad AS lo, max(total_transits) + pad AS hi, unnest(range(12)) AS bin
    FROM dated_canal WHERE total_transits IS NOT NULL GROUP BY waterway_id
), edges AS (
    SELECT waterway_id, bin::INT AS bin, lo + bin * ((hi - lo) / 12) AS lower_edge,
        if(bin = 11, hi, lo + (bin + 1) * ((hi - lo) / 12)) AS upper_edge
    FROM bins
)
SELECT edges.*,
    count(*) FILTER (total_transits >= lower_edge AND (total_transits < upper_edge OR bin = 11)) AS n
FROM edges JOIN dated_canal USING (waterway_id)
GROUP BY ALL
