-- uses: scores_with_depth
WITH line AS (
    SELECT min(x) AS lo, max(x) AS hi, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        unnest(range(50)) AS seq
    FROM scores_with_depth HAVING lo < hi
)
SELECT 'point' AS kind, row_no AS seq, iso3, x AS lpi_score, y AS depth FROM scores_with_depth
UNION ALL
SELECT 'line', seq, NULL, lo + (hi - lo) * seq / 49 AS x, slope * x + intercept FROM line
