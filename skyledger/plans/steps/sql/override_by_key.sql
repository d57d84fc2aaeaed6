SELECT report_id, forecast_site_code, region FROM curated_reports
