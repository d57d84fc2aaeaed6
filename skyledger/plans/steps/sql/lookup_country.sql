SELECT report_id, region, country FROM curated_reports
