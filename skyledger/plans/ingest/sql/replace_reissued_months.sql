SELECT forecast_site_code, obs_month, batch_id,
       count(*) OVER deliveries - 1 AS replaced_batches, stored_rows, mean_temperature
FROM (
    SELECT forecast_site_code, date_trunc('month', observation_date)::DATE AS obs_month, batch_id,
           count(*) AS stored_rows, avg(screen_temperature) AS mean_temperature
    FROM curated_batches
    GROUP BY ALL
)
WINDOW deliveries AS (PARTITION BY forecast_site_code, obs_month)
QUALIFY batch_id = max(batch_id) OVER deliveries
