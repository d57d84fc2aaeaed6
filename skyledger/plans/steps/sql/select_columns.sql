SELECT forecast_site_code, latitude, longitude FROM valid_reports
