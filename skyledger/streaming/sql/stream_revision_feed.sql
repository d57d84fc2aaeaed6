SELECT report_id, lag(report_id) OVER by_arrival AS previous_report_id, forecast_site_code,
       hour_start, lag(screen_temperature) OVER by_arrival AS old_temperature,
       screen_temperature AS new_temperature
FROM readings
WINDOW by_arrival AS (PARTITION BY forecast_site_code, hour_start ORDER BY received_at, report_id)
QUALIFY previous_report_id IS NOT NULL AND old_temperature IS DISTINCT FROM new_temperature
