SELECT batch_id, file_name, status <> 'bad_encoding' AS decodable, data_rows FROM file_audits
