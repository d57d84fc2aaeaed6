SELECT *
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY forecast_site_code, hour_start ORDER BY received_at DESC, report_id DESC) = 1
