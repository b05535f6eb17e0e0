-- uses: screened_trade
SELECT * REPLACE (coalesce(reason, 'duplicate') AS reason)
FROM (
    SELECT *, if(
        reason IS NULL, min(row_no) OVER (PARTITION BY year, reporter, partner, flow, reason), NULL
    ) AS kept_row_no
    FROM screened_trade
)
WHERE row_no IS DISTINCT FROM kept_row_no
