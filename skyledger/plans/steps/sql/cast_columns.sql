SELECT * FROM valid_reports
