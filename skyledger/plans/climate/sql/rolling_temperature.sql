SELECT forecast_site_code, hour_start, count(screen_temperature) OVER one_day AS hours_24h,
       avg(screen_temperature) OVER one_day AS mean_24h,
       min(screen_temperature) OVER one_day AS min_24h,
       max(screen_temperature) OVER one_day AS max_24h,
       avg(screen_temperature) OVER one_week AS mean_7d
FROM station_hours
WINDOW one_day AS (
           PARTITION BY forecast_site_code ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING),
       one_week AS (
           PARTITION BY forecast_site_code ORDER BY hour_start RANGE INTERVAL 167 HOURS PRECEDING)
