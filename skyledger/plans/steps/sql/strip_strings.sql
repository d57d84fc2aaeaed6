SELECT report_id,
       regexp_replace(COLUMNS('date|name|region|country'),
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
FROM observations
