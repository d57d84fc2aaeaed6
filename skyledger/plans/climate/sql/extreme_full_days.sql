WITH full_days AS (
    SELECT forecast_site_code, obs_day, first(country) FILTER (observation_time = 12) AS country,
           min(exact) AS lowest, max(exact) AS highest, first(hundredths) * 0.01 AS mean
    FROM hourly_temperatures
    JOIN daily_means USING (forecast_site_code, obs_day)
    WHERE hours = 24
    GROUP BY ALL
), figures AS (
    SELECT country,
           unnest(['highest_mean', 'lowest_mean', 'highest_maximum', 'highest_minimum',
                   'widest_range']) AS measure,
           forecast_site_code, obs_day,
           unnest([mean, mean, highest, lowest, highest - lowest])::DOUBLE AS degrees
    FROM full_days
)
SELECT *
FROM figures
WINDOW contest AS (PARTITION BY country, measure)
QUALIFY degrees = if(measure = 'lowest_mean', min(degrees) OVER contest, max(degrees) OVER contest)
