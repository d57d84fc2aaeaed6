SELECT forecast_site_code, hour_start, count(*) AS readings,
       count(DISTINCT (wind_direction, wind_speed, wind_gust, visibility, screen_temperature,
                       pressure, significant_weather_code)) AS variants,
       min(screen_temperature) AS min_temperature, max(screen_temperature) AS max_temperature,
       last(report_id ORDER BY received_at, report_id) AS latest_report_id
FROM readings
GROUP BY ALL
HAVING variants >= 2
