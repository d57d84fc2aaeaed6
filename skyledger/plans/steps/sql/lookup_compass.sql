SELECT report_id, wind_direction, wind_compass FROM curated_reports
