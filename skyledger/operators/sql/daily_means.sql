SELECT forecast_site_code, obs_day, daily_mean, n AS hours,
       (sign(total) * ((2 * abs(total) + n * 10000) // (n * 20000)))::BIGINT AS hundredths
FROM (
    SELECT forecast_site_code, obs_day, avg(screen_temperature) AS daily_mean, count(*) AS n,
           (sum(exact) * 1000000)::BIGINT AS total
    FROM hourly_temperatures
    GROUP BY ALL
)
