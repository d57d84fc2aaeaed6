WITH shared AS (
    SELECT n.forecast_site_code, neighbour_code, own.screen_temperature AS x,
           other.screen_temperature AS y
    FROM neighbours n
    JOIN hourly_temperatures own ON own.forecast_site_code = n.forecast_site_code
    JOIN hourly_temperatures other
        ON other.forecast_site_code = n.neighbour_code AND other.hour_start = own.hour_start
)
SELECT forecast_site_code, neighbour_code, count(x) AS shared_hours, avg(x - y) AS mean_difference,
       sqrt(avg((x - y) ^ 2)) AS rms_difference,
       if(count(x) >= 24 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL)
           AS correlation
FROM neighbours
LEFT JOIN shared USING (forecast_site_code, neighbour_code)
GROUP BY ALL
