WITH curves AS (
    SELECT forecast_site_code, obs_day, list((exact * 1000000)::BIGINT ORDER BY hour_start) AS curve
    FROM hourly_temperatures
    GROUP BY ALL
    HAVING count(*) = 24
), closest AS (
    SELECT d.forecast_site_code, d.obs_day, e.obs_day AS analogue_day,
           list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2])
                     FOR pair IN list_zip(d.curve, e.curve)]) AS squares
    FROM curves d
    JOIN curves e ON e.forecast_site_code = d.forecast_site_code AND e.obs_day < d.obs_day
    QUALIFY row_number() OVER (
        PARTITION BY d.forecast_site_code, d.obs_day ORDER BY squares, e.obs_day DESC) = 1
)
SELECT c.* EXCLUDE (squares), sqrt(squares / 24) / 1000000 AS rms_difference,
       daily_mean AS following_mean
FROM closest c
LEFT JOIN daily_means m
    ON m.forecast_site_code = c.forecast_site_code AND m.obs_day = analogue_day + 1
