-- The records of every decodable file, with their cleaned `cells`.
SELECT batch_id, file_name, line_no, status, header,
       [if(field IN ('', '-99', '-99.0', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL,
           regexp_replace(field, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        FOR field IN fields] AS cells
FROM file_lines
JOIN file_audits USING (batch_id, file_name)
WHERE NOT is_header AND status <> 'bad_encoding'
