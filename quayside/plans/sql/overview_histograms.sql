-- uses: raw_measures, dated_canal
WITH points AS (
    SELECT * FROM raw_measures
    WHERE measure IN ('lpi_score', 'congestion_index', 'trade_value_usd', 'distance_km')
    UNION ALL SELECT 'total_transits', total_transits FROM dated_canal
), ranges AS (
    SELECT measure, if(min(value) = max(value), 0.5, 0) AS pad,
        min(value) - pad AS lo, max(value) + pad AS hi, unnest([12, 10]) AS bins
    FROM points WHERE value IS NOT NULL GROUP BY measure
), edges AS (
    SELECT measure, bins, bin::INT AS bin, lo + bin * ((hi - lo) / bins) AS lower_edge,
        if(bin = bins - 1, hi, lo + (bin + 1) * ((hi - lo) / bins)) AS upper_edge
    FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges)
)
SELECT edges.*,
    count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin = bins - 1)) AS n
FROM edges JOIN points USING (measure)
GROUP BY ALL
