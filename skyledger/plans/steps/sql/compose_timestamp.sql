SELECT report_id, observation_date_time FROM curated_reports
