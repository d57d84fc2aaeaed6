WITH kept AS (
    SELECT forecast_site_code, site_name, latitude, longitude, region, hour_start,
           row_number() OVER (PARTITION BY forecast_site_code ORDER BY hour_start)
           - row_number() OVER (
               PARTITION BY forecast_site_code, site_name, latitude, longitude, region
               ORDER BY hour_start) AS stretch
    FROM station_hours
    WHERE site_name IS NOT NULL AND latitude + longitude IS NOT NULL
)
SELECT forecast_site_code, (row_number() OVER by_time)::INT AS version_no, site_name, latitude,
       longitude, region, valid_from, lead(valid_from) OVER by_time AS valid_to, hours
FROM (
    SELECT * EXCLUDE (hour_start), min(hour_start) AS valid_from, count(*) AS hours
    FROM kept
    GROUP BY ALL
)
WINDOW by_time AS (PARTITION BY forecast_site_code ORDER BY valid_from)
