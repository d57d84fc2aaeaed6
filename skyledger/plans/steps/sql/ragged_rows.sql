SELECT batch_id, file_name, line_no, len(cells)::INT AS width FROM file_records WHERE width <> 15
