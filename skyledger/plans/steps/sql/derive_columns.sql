SELECT * EXCLUDE (received_at, supplied_country) FROM curated_reports
