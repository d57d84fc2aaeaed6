SELECT * EXCLUDE (batch_id, file_name, line_no) FROM imported_records
