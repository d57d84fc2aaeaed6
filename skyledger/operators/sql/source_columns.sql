-- The rule of each CSV column: a spelling for all, and bounds for numbers.
SELECT *
FROM (VALUES
    (1, 'ForecastSiteCode', true, 'integer', 1000, 100000),
    (2, 'ObservationTime', true, 'integer', 0, 24),
    (3, 'ObservationDate', true, 'date', NULL, NULL),
    (4, 'WindDirection', true, 'integer', 0, 17),
    (5, 'WindSpeed', false, 'whole', 0, 255),
    (6, 'WindGust', false, 'whole', 0, 255),
    (7, 'Visibility', false, 'whole', 0, 125000),
    (8, 'ScreenTemperature', false, 'number', -50, 50),
    (9, 'Pressure', false, 'whole', 870, 1085),
    (10, 'SignificantWeatherCode', false, 'whole', 0, 31),
    (11, 'SiteName', true, 'text', NULL, NULL),
    (12, 'Latitude', true, 'number', -90, 90),
    (13, 'Longitude', true, 'number', -180, 80),
    (14, 'Region', false, 'text', NULL, NULL),
    (15, 'Country', false, 'text', NULL, NULL)
) AS rules (column_no, column_name, required, kind, low, high)
