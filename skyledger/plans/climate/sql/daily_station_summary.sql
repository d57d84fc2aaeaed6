SELECT forecast_site_code, obs_day, count(*) AS hours,
       count(screen_temperature) AS temperature_hours, min(screen_temperature) AS min_temperature,
       max(screen_temperature) AS max_temperature, avg(screen_temperature) AS mean_temperature,
       (first(observation_time ORDER BY screen_temperature DESC, observation_time)
           FILTER (screen_temperature IS NOT NULL))::INT AS warmest_hour,
       avg(wind_speed) AS mean_wind_speed, max(wind_gust) AS max_gust,
       min(visibility) AS min_visibility, avg(pressure) AS mean_pressure,
       last(significant_weather_code ORDER BY code_hours, significant_weather_code)
           AS main_weather_code
FROM (
    SELECT *, count(significant_weather_code) OVER (
                  PARTITION BY forecast_site_code, obs_day, significant_weather_code) AS code_hours
    FROM station_hours
)
GROUP BY ALL
