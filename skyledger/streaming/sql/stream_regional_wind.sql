SELECT region, window_start, count(*) AS readings, avg(wind_speed) AS mean_wind_speed,
       max(wind_gust) AS max_gust
FROM (
    SELECT *, hour_start - to_hours(observation_time % 3 + unnest([0, 3])) AS window_start
    FROM readings
    WHERE received_at <= hour_start + INTERVAL 3 HOUR
)
GROUP BY ALL
