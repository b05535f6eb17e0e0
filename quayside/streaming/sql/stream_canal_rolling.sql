-- uses: dated_canal
SELECT row_no, waterway_id, date, total_transits,
    round_even((known / nullif(lag(known) OVER series, 0) - 1) * 1e4, 0) / 1e4 AS mom_change_pct,
    round_even(avg(total_transits::DOUBLE) OVER (series ROWS 2 PRECEDING) * 10, 0) / 10
        AS rolling_3m,
    round_even(avg(total_transits::DOUBLE) OVER (series ROWS 11 PRECEDING) * 10, 0) / 10
        AS rolling_12m
FROM (
    SELECT *,
        last_value(total_transits IGNORE NULLS) OVER (PARTITION BY waterway_id ORDER BY row_no)
            AS known
    FROM dated_canal
)
WINDOW series AS (PARTITION BY waterway_id ORDER BY row_no)
