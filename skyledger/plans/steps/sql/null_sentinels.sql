SELECT * FROM unmarked_reports
