SELECT *
FROM (VALUES (0, 1000, 'Very poor'), (1000, 4000, 'Poor'), (4000, 10000, 'Moderate'),
             (10000, 20000, 'Good'), (20000, 40000, 'Very good'), (40000, 125000, 'Excellent')
) AS bands (band_start, band_end, visibility_description)
