SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(growing) OVER so_far AS growing_to_date,
       count(*) FILTER (frost) OVER so_far AS frost_days_to_date
FROM (
    SELECT forecast_site_code, obs_day, greatest(0, 15.5 - avg(screen_temperature)) AS heating,
           greatest(0, avg(screen_temperature) - 5) AS growing, min(exact) < 0 AS frost
    FROM hourly_temperatures
    GROUP BY ALL
    HAVING count(*) >= 18
)
WINDOW so_far AS (PARTITION BY forecast_site_code, year(obs_day) ORDER BY obs_day)
