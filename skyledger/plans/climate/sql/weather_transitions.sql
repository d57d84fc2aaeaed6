SELECT a.region, a.significant_weather_code AS from_code, b.significant_weather_code AS to_code,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.region, from_code) AS probability
FROM station_hours a
JOIN station_hours b
    ON b.forecast_site_code = a.forecast_site_code AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
WHERE from_code + to_code IS NOT NULL
GROUP BY a.region, from_code, to_code
