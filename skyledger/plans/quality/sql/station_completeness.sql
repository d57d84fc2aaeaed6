WITH days AS (
    SELECT forecast_site_code, obs_month, obs_day, count(*) AS hours,
           count(screen_temperature) AS temperatures
    FROM station_hours
    GROUP BY ALL
)
SELECT forecast_site_code, obs_month, readings, sum(hours)::BIGINT AS hours_reported,
       24 * day(last_day(obs_month)) AS hours_expected,
       sum(temperatures)::BIGINT AS temperature_hours,
       count(*) FILTER (temperatures = 24) AS full_days,
       hours_reported / hours_expected AS completeness
FROM days
JOIN (SELECT forecast_site_code, obs_month, count(*) AS readings FROM readings GROUP BY ALL)
    USING (forecast_site_code, obs_month)
GROUP BY forecast_site_code, obs_month, readings
