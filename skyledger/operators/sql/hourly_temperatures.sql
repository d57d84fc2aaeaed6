SELECT *, screen_temperature::DECIMAL(18, 6) AS exact
FROM station_hours
WHERE screen_temperature IS NOT NULL
