SELECT report_id, left(site_name, if(forecast_site_code < 10000, -7, -8)) AS site_name
FROM valid_reports
