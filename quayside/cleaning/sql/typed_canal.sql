-- The raw canal reports, with a null for any date that is not a real day written yyyy-MM-dd.
SELECT * REPLACE (
    if(regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001', TRY_CAST(date AS DATE), NULL)
    AS date
)
FROM canal_traffic
