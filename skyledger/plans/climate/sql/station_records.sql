WITH figures AS (
    SELECT forecast_site_code,
           unnest(['highest_temperature', 'lowest_temperature', 'highest_gust', 'lowest_pressure'])
               AS record_kind,
           obs_day,
           unnest([max(screen_temperature), min(screen_temperature), max(wind_gust), min(pressure)])
               AS record_value
    FROM station_hours
    GROUP BY forecast_site_code, obs_day
)
SELECT *, lag(record_value) OVER by_day AS previous_value, lag(obs_day) OVER by_day AS previous_day,
       lead(obs_day) OVER by_day IS NULL AS still_stands
FROM figures f
WHERE record_value IS NOT NULL AND NOT EXISTS (
    FROM figures e
    WHERE e.forecast_site_code = f.forecast_site_code AND e.record_kind = f.record_kind
      AND e.obs_day < f.obs_day
      AND if(f.record_kind LIKE 'high%', 1, -1) * (e.record_value - f.record_value) >= 0)
WINDOW by_day AS (PARTITION BY forecast_site_code, record_kind ORDER BY obs_day)
