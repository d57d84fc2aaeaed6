SELECT * EXCLUDE (header_line, header) FROM file_audits
