-- uses: typed_logistics
SELECT if(lpi_score >= (SELECT median(lpi_score) FROM typed_logistics), 'high', 'low') AS lpi_group,
    timeliness
FROM typed_logistics WHERE lpi_score IS NOT NULL AND timeliness IS NOT NULL
