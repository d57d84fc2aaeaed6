SELECT report_id, check_name, forecast_site_code, hour_start
FROM (
    SELECT *, unnest([
        if(wind_gust < wind_speed, 'gust_below_speed', NULL),
        if(significant_weather_code = 6 AND visibility >= 1000, 'fog_with_clear_view', NULL),
        if(significant_weather_code BETWEEN 22 AND 27 AND screen_temperature > 6,
           'snow_when_warm', NULL),
        if(significant_weather_code BETWEEN 9 AND 15 AND screen_temperature < -5,
           'frozen_rain', NULL),
        if(received_at < hour_start, 'received_before_observed', NULL)]) AS check_name
    FROM readings
)
WHERE check_name IS NOT NULL
