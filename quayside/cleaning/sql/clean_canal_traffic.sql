-- uses: dated_canal
WITH reconciled AS (
    SELECT * REPLACE (if(
        bool_or(TRY(abs(northbound + southbound - total_transits)) > 5)
            OVER (PARTITION BY waterway_id),
        TRY(northbound + southbound),
        total_transits
    ) AS total_transits)
    FROM dated_canal
), filled AS (
    SELECT *,
        last_value(total_transits IGNORE NULLS) OVER (PARTITION BY waterway_id ORDER BY row_no)
            AS known,
        avg(total_transits) FILTER (event_flag = 'Normal') OVER (PARTITION BY waterway_id) AS normal
    FROM reconciled
)
SELECT * EXCLUDE (known, normal),
    quarter(date)::INT AS quarter,
    'Q' || quarter(date) AS quarter_label,
    strftime(date, '%Y-%m') AS year_month,
    round_even((known / nullif(lag(known) OVER series, 0) - 1) * 1e4, 0) / 1e4 AS mom_change_pct,
    round_even(avg(total_transits::DOUBLE) OVER (series ROWS 2 PRECEDING) * 10, 0) / 10
        AS rolling_3m,
    round_even(avg(total_transits::DOUBLE) OVER (series ROWS 11 PRECEDING) * 10, 0) / 10
        AS rolling_12m,
    if(event_flag = 'Normal', 0, 1) AS is_crisis,
    round_even(total_transits / nullif(normal, 0) * 1000, 0) / 1000 AS transit_vs_normal
FROM filled
WINDOW series AS (PARTITION BY waterway_id ORDER BY row_no)
