SELECT own.forecast_site_code, own.hour_start, own.screen_temperature, count(*)::INT AS neighbours,
       median(other.screen_temperature) AS neighbour_median,
       own.screen_temperature - neighbour_median AS difference
FROM hourly_temperatures own
JOIN neighbours n ON n.forecast_site_code = own.forecast_site_code
JOIN hourly_temperatures other
    ON other.forecast_site_code = n.neighbour_code AND other.hour_start = own.hour_start
GROUP BY own.forecast_site_code, own.hour_start, own.screen_temperature
HAVING count(*) >= 3 AND round(abs(difference), 8) > 6
