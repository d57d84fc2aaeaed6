SELECT t.forecast_site_code, t.hour_start, t.screen_temperature,
       p.screen_temperature AS previous_temperature, n.screen_temperature AS next_temperature,
       CASE WHEN t.exact > greatest(p.exact, n.exact) + 5 THEN 'up'
            WHEN t.exact < least(p.exact, n.exact) - 5 THEN 'down' END AS direction
FROM hourly_temperatures t
JOIN hourly_temperatures p
    ON p.forecast_site_code = t.forecast_site_code AND p.hour_start = t.hour_start - INTERVAL 1 HOUR
JOIN hourly_temperatures n
    ON n.forecast_site_code = t.forecast_site_code AND n.hour_start = t.hour_start + INTERVAL 1 HOUR
WHERE direction IS NOT NULL
