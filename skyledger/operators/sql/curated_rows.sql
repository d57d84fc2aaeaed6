SELECT DISTINCT * EXCLUDE (report_id, received_at, supplied_country) FROM curated_reports
