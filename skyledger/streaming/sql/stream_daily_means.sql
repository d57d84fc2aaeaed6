SELECT forecast_site_code, obs_day, count(*) AS hours,
       count(screen_temperature) AS temperature_hours, avg(screen_temperature) AS mean_temperature,
       max(screen_temperature) AS max_temperature
FROM station_hours
GROUP BY ALL
