WITH chosen AS (
    SELECT bulletin_at, forecast_site_code,
           arg_max(report_id, (hour_start, received_at, report_id)) AS report_id
    FROM (SELECT DISTINCT obs_day + INTERVAL 9 HOUR AS bulletin_at FROM readings)
    JOIN readings ON greatest(received_at, hour_start) <= bulletin_at
    GROUP BY ALL
)
SELECT c.*, hour_start, screen_temperature, date_diff('hour', hour_start, bulletin_at) AS age_hours,
       c.report_id NOT IN (SELECT report_id FROM station_hours) AS later_revised
FROM chosen c
JOIN readings r ON r.report_id = c.report_id
