WITH ordered AS (
    SELECT *, row_number() OVER (
                  PARTITION BY forecast_site_code
                  ORDER BY hour_start DESC, received_at DESC, report_id DESC) AS age
    FROM readings
), gusts AS (
    SELECT forecast_site_code, arg_min(wind_gust, age) AS last_gust,
           arg_min(hour_start, age) AS last_gust_at
    FROM ordered
    WHERE wind_gust IS NOT NULL
    GROUP BY ALL
)
SELECT forecast_site_code, report_id, hour_start, screen_temperature, wind_speed, wind_compass,
       weather_type, last_gust, last_gust_at
FROM ordered
LEFT JOIN gusts USING (forecast_site_code)
LEFT JOIN compass_points USING (wind_direction)
JOIN weather_types ON weather_code = coalesce(significant_weather_code, -1)
WHERE age = 1
