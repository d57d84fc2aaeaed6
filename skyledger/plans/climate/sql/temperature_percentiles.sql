SELECT region, obs_month, count(*) AS hours,
       quantile_cont(screen_temperature, 0.05) AS p05,
       quantile_cont(screen_temperature, 0.25) AS p25,
       quantile_cont(screen_temperature, 0.5) AS p50,
       quantile_cont(screen_temperature, 0.75) AS p75,
       quantile_cont(screen_temperature, 0.95) AS p95
FROM hourly_temperatures
GROUP BY ALL
