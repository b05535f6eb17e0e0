-- uses: timeliness_halves
WITH ranges AS (
    SELECT lpi_group, if(min(timeliness) = max(timeliness), 0.5, 0) AS pad,
        min(timeliness) - pad AS lo, max(timeliness) + pad AS hi, unnest(range(10)) AS bin
    FROM timeliness_halves GROUP BY lpi_group
), edges AS (
    SELECT lpi_group, bin::INT AS bin, lo + bin * ((hi - lo) / 10) AS lower_edge,
        if(bin = 9, hi, lo + (bin + 1) * ((hi - lo) / 10)) AS upper_edge
    FROM ranges
)
SELECT edges.*,
    count(*) FILTER (timeliness >= lower_edge AND (timeliness < upper_edge OR bin = 9)) AS n
FROM edges JOIN timeliness_halves USING (lpi_group)
GROUP BY ALL
