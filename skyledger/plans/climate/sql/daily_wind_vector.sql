SELECT forecast_site_code, obs_day, hours, mean_speed, sqrt(east ^ 2 + north ^ 2) AS vector_speed,
       if(vector_speed < 0.000001, NULL,
          round(degrees(atan2(east, north)) + if(east < 0, 360, 0), 3) % 360) AS from_degrees
FROM (
    SELECT forecast_site_code, obs_day, count(*) AS hours, avg(wind_speed) AS mean_speed,
           avg(wind_speed * sin(wind_direction * pi() / 8)) AS east,
           avg(wind_speed * cos(wind_direction * pi() / 8)) AS north
    FROM station_hours
    WHERE wind_direction + wind_speed IS NOT NULL
    GROUP BY ALL
)
