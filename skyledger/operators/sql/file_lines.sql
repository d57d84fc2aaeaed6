-- The decodable lines that are not blank, split into fields.
SELECT batch_id, file_name, line_no,
       line_no = min(line_no) OVER (PARTITION BY batch_id, file_name) AS is_header,
       [if(field[1] = '"',
           replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
               || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
           field)
        FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS fields
FROM (
    SELECT *, regexp_replace(if(line_no = 1 AND text[1] = chr(65279), text[2:], text), '\r$', '')
                  AS line
    FROM (SELECT *, try(decode(raw_line)) AS text FROM csv_lines)
)
WHERE trim(line, ' ') <> ''
