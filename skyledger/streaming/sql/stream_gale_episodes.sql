WITH gales AS (
    SELECT forecast_site_code, hour_start, max(wind_speed) AS speed, max(wind_gust) AS gust,
           count(*) OVER (
               PARTITION BY forecast_site_code ORDER BY hour_start
               RANGE INTERVAL 3 HOURS PRECEDING) = 1 AS opens
    FROM readings
    WHERE wind_speed >= 39 OR wind_gust >= 50
    GROUP BY forecast_site_code, hour_start
)
SELECT forecast_site_code, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*) AS gale_hours, max(speed) AS peak_speed, max(gust) AS peak_gust
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY forecast_site_code ORDER BY hour_start) AS episode
    FROM gales
)
GROUP BY forecast_site_code, episode
