-- uses: clean_canal_traffic
SELECT waterway_id, min(row_no) AS first_row_no, min(date) AS start_date, max(date) AS end_date,
    count(*) AS n_rows, min(total_transits) AS min_transits,
    fsum(normal - total_transits) AS lost_transits
FROM (
    SELECT *, sum(1 - is_crisis) OVER (PARTITION BY waterway_id ORDER BY row_no) AS episode,
        avg(total_transits) FILTER (is_crisis = 0) OVER (PARTITION BY waterway_id) AS normal
    FROM clean_canal_traffic
)
WHERE is_crisis = 1
GROUP BY waterway_id, episode
