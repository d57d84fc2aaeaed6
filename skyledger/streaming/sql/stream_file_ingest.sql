SELECT batch_id, file_name, observation_date::DATE AS obs_day, count(*) AS stored_rows,
       count(DISTINCT forecast_site_code) AS stations, avg(screen_temperature) AS mean_temperature
FROM curated_files
GROUP BY ALL
