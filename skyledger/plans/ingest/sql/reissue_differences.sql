WITH delivered AS (
    SELECT *, date_trunc('month', observation_date) AS obs_month FROM curated_batches
), reissues AS (
    SELECT forecast_site_code, obs_month, batch_id AS later,
           lag(batch_id) OVER (PARTITION BY forecast_site_code, obs_month ORDER BY batch_id)
               AS earlier
    FROM (SELECT DISTINCT forecast_site_code, obs_month, batch_id FROM delivered)
    QUALIFY earlier IS NOT NULL
), new_rows AS (
    SELECT * EXCLUDE (batch_id)
    FROM reissues JOIN delivered USING (forecast_site_code, obs_month)
    WHERE batch_id = later
), old_rows AS (
    SELECT * EXCLUDE (batch_id)
    FROM reissues JOIN delivered USING (forecast_site_code, obs_month)
    WHERE batch_id = earlier
)
SELECT later AS batch_id, earlier AS previous_batch_id, change_kind, forecast_site_code,
       observation_date_time, site_name, wind_direction, wind_speed, wind_gust, visibility,
       screen_temperature, pressure, significant_weather_code
FROM (
    SELECT 'added' AS change_kind, * FROM (FROM new_rows EXCEPT FROM old_rows)
    UNION ALL
    SELECT 'removed', * FROM (FROM old_rows EXCEPT FROM new_rows)
)
