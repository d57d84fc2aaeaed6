SELECT * EXCLUDE (line_no) FROM imported_records
