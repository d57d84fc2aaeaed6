WITH gaps AS (
    SELECT forecast_site_code, hour_start, screen_temperature AS earlier,
           lead(screen_temperature) OVER by_time AS later,
           date_diff('hour', hour_start, lead(hour_start) OVER by_time) AS apart
    FROM hourly_temperatures
    WINDOW by_time AS (PARTITION BY forecast_site_code ORDER BY hour_start)
    QUALIFY apart BETWEEN 2 AND 7
)
SELECT forecast_site_code, hour_start, screen_temperature AS temperature, false AS interpolated
FROM hourly_temperatures
UNION ALL
SELECT forecast_site_code, hour_start + to_hours(step),
       (earlier * (apart - step) + later * step) / apart, true
FROM (SELECT *, unnest(range(1, apart)) AS step FROM gaps)
