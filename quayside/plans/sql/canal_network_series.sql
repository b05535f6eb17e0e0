-- uses: clean_canal_traffic
WITH months AS (
    SELECT year_month, count(*) AS n_waterways, sum(is_crisis)::BIGINT AS crisis_waterways,
        sum(total_transits)::BIGINT AS total_transits
    FROM (
        SELECT * FROM clean_canal_traffic WHERE total_transits IS NOT NULL
        QUALIFY row_no = min(row_no) OVER (PARTITION BY waterway_id, year_month)
    )
    GROUP BY year_month
)
SELECT *,
    round_even((total_transits / nullif(lag(total_transits) OVER series, 0) - 1) * 1e4, 0) / 1e4
        AS mom_change_pct,
    round_even(avg(total_transits::DOUBLE) OVER (series ROWS 2 PRECEDING) * 10, 0) / 10
        AS rolling_3m,
    round_even(avg(total_transits::DOUBLE) OVER (series ROWS 11 PRECEDING) * 10, 0) / 10
        AS rolling_12m
FROM months
WINDOW series AS (ORDER BY year_month)
