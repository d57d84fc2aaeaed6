SELECT *, hours / sum(hours) OVER (PARTITION BY forecast_site_code) AS share
FROM (
    SELECT forecast_site_code, if(wind_speed = 0, NULL, p.wind_compass) AS wind_compass,
           CASE WHEN wind_speed = 0 THEN 'calm' WHEN wind_speed <= 12 THEN 'light'
                WHEN wind_speed <= 24 THEN 'moderate' WHEN wind_speed <= 38 THEN 'strong'
                ELSE 'gale' END AS speed_class,
           count(*) AS hours
    FROM station_hours
    JOIN compass_points p USING (wind_direction)
    WHERE wind_speed IS NOT NULL
    GROUP BY ALL
)
