SELECT t.forecast_site_code, t.hour_start, t.pressure, p.pressure - t.pressure AS fall_hpa,
       max(n.wind_speed) AS max_wind_next_12h,
       (min(date_diff('hour', t.hour_start, n.hour_start)) FILTER (n.wind_speed >= 39))::INT
           AS hours_to_gale
FROM station_hours t
JOIN station_hours p
    ON p.forecast_site_code = t.forecast_site_code AND p.hour_start = t.hour_start - INTERVAL 3 HOUR
LEFT JOIN station_hours n ON n.forecast_site_code = t.forecast_site_code
    AND n.hour_start > t.hour_start AND n.hour_start <= t.hour_start + INTERVAL 12 HOUR
WHERE p.pressure - t.pressure >= 4
GROUP BY ALL
