-- Each station's latest coordinates, also as a `unit` vector from the Earth's centre.
SELECT forecast_site_code, latitude, longitude,
       [cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))] AS unit
FROM readings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY forecast_site_code ORDER BY received_at DESC, report_id DESC) = 1
