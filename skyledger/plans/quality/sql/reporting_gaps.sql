SELECT forecast_site_code, previous + INTERVAL 1 HOUR AS gap_start,
       hour_start - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', previous, hour_start) - 1 AS missing_hours
FROM (
    SELECT *, lag(hour_start) OVER (PARTITION BY forecast_site_code ORDER BY hour_start) AS previous
    FROM station_hours
)
WHERE missing_hours >= 1
