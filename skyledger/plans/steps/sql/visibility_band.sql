SELECT report_id, visibility, visibility_description FROM curated_reports
