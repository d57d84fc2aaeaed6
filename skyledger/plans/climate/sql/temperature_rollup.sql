SELECT obs_month,
       CASE grouping(country, region, forecast_site_code)
           WHEN 0 THEN 'station' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all'
       END AS area_level,
       country, region, forecast_site_code, count(DISTINCT forecast_site_code) AS stations,
       count(*) AS hours, avg(screen_temperature) AS mean_temperature,
       min(screen_temperature) AS min_temperature, max(screen_temperature) AS max_temperature
FROM hourly_temperatures
GROUP BY obs_month, ROLLUP (country, region, forecast_site_code)
