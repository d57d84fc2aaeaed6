SELECT state, county, obs_day, count(DISTINCT forecast_site_code) AS stations, count(*) AS hours,
       avg(screen_temperature) AS mean_temperature, max(screen_temperature) AS max_temperature
FROM hourly_temperatures
LEFT JOIN nearest_places USING (latitude, longitude)
GROUP BY ALL
