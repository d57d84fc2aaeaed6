SELECT batch_id, file_name, header_line, len(header)::INT AS header_width,
       if(status LIKE '%_columns', status, NULL) AS header_fault
FROM file_audits
WHERE data_rows > 0
