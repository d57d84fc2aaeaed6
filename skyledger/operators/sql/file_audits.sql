SELECT batch_id, file_name,
       CASE WHEN NOT decodable THEN 'bad_encoding'
            WHEN records IS NULL THEN 'empty'
            WHEN len(h.fields) < 15 THEN 'missing_columns'
            WHEN len(h.fields) > 15 THEN 'extra_columns'
            WHEN h.fields <> (SELECT list(column_name ORDER BY column_no) FROM source_columns)
                THEN 'unexpected_columns'
            WHEN long > 0 THEN 'long_rows'
            ELSE 'ok' END AS status,
       if(decodable, coalesce(records, 0), NULL) AS data_rows,
       if(decodable, coalesce(short, 0), NULL) AS short_rows,
       if(decodable, coalesce(long, 0), NULL) AS long_rows,
       h.line_no AS header_line, h.fields AS header
FROM (
    SELECT batch_id, file_name, bool_and(try(decode(raw_line)) IS NOT NULL) AS decodable
    FROM csv_lines
    GROUP BY ALL
)
LEFT JOIN (SELECT * FROM file_lines WHERE is_header) h USING (batch_id, file_name)
LEFT JOIN (
    SELECT batch_id, file_name, count(*) AS records, count(*) FILTER (len(fields) < 15) AS short,
           count(*) FILTER (len(fields) > 15) AS long
    FROM file_lines
    WHERE NOT is_header
    GROUP BY ALL
) USING (batch_id, file_name)
