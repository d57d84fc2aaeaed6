SELECT * FROM imported_records
