SELECT report_id, significant_weather_code, weather_type FROM curated_reports
