-- uses: typed_canal
SELECT waterway_id, count(*) AS n_rows, count(*) - count(date) AS bad_dates,
    strftime(min(date), '%Y-%m') AS first_month,
    strftime(max(date), '%Y-%m') AS last_month,
    coalesce(max(month) - min(month) + 1 - count(DISTINCT month), 0) AS missing_months,
    count(date) - count(DISTINCT month) AS repeated_rows,
    count(*) FILTER (date < latest) AS late_rows,
    bad_dates + missing_months + repeated_rows + late_rows = 0 AS is_regular
FROM (
    SELECT *, year(date) * 12 + month(date) AS month,
        max(date) OVER (PARTITION BY waterway_id ORDER BY row_no) AS latest
    FROM typed_canal
)
GROUP BY waterway_id
