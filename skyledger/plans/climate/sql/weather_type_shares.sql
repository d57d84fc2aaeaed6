SELECT country, obs_month, weather_type, count(*) AS hours,
       count(DISTINCT forecast_site_code) AS stations,
       count(*) / sum(count(*)) OVER (PARTITION BY country, obs_month) AS share,
       avg(screen_temperature) AS mean_temperature
FROM station_hours
JOIN weather_types ON weather_code = coalesce(significant_weather_code, -1)
GROUP BY country, obs_month, weather_type
