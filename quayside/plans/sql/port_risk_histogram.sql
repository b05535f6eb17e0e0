-- uses: clean_ports
WITH bins AS (
    SELECT if(min(risk_score) = max(risk_score), 0.5, 0) AS pad,
        min(risk_score) - pad AS lo, max(risk_score) + pad AS hi, unnest(range(20)) AS bin
    FROM clean_ports HAVING count(risk_score) > 0
), edges AS (
    SELECT bin::INT AS bin, lo + bin * ((hi - lo) / 20) AS lower_edge,
        if(bin = 19, hi, lo + (bin + 1) * ((hi - lo) / 20)) AS upper_edge
    FROM bins
)
SELECT *, (
    SELECT count(*) FROM clean_ports
    WHERE risk_score >= lower_edge AND (risk_score < upper_edge OR bin = 19)
) AS n
FROM edges
