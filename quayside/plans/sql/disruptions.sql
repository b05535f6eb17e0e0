SELECT * FROM (
    VALUES (DATE '2020-04-01', 'COVID-19'), (DATE '2021-03-01', 'Ever Given'),
        (DATE '2023-12-01', 'Crise Houthi')
) markers(marker_date, label)
