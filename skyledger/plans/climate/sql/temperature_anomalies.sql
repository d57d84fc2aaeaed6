SELECT forecast_site_code, hour_start, screen_temperature, count(*) OVER alike AS peers,
       avg(screen_temperature) OVER alike AS normal_temperature,
       screen_temperature - normal_temperature AS anomaly,
       if(peers >= 5 AND count(DISTINCT exact) OVER alike > 1,
          anomaly / stddev_samp(screen_temperature) OVER alike, NULL) AS z_score
FROM hourly_temperatures
WINDOW alike AS (PARTITION BY forecast_site_code, month(obs_day), observation_time)
