SELECT forecast_site_code, min(hour_start) AS run_start, max(hour_start) AS run_end,
       count(*) AS hours, min(screen_temperature) AS screen_temperature
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (
                  PARTITION BY forecast_site_code, exact ORDER BY hour_start)) AS run
    FROM hourly_temperatures
)
GROUP BY forecast_site_code, exact, run
HAVING count(*) >= 6
