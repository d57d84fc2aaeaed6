SELECT forecast_site_code, hour_start, report_id, received_at, wind_direction, wind_speed,
       wind_gust, visibility, screen_temperature, pressure, significant_weather_code
FROM station_hours
