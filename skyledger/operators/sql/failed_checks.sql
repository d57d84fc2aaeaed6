SELECT batch_id, file_name, line_no, column_name, rule_name, cell_value, kind
FROM (
    SELECT *, unnest(CASE
        WHEN coalesce(cell_value, '') = '' THEN [if(required, 'required', NULL)]
        WHEN kind = 'text'
            THEN [if(cell_value SIMILAR TO '[A-Za-z0-9 &,./()"''-]{1,50}', NULL, 'pattern')]
        WHEN kind = 'date' THEN [if(
            strftime(try_cast(cell_value AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = cell_value
                AND len(cell_value) = 19 AND cell_value > '0001', NULL, 'format')]
        ELSE [
            if(cell_value SIMILAR TO '[+-]?[0-9]+'
               OR kind = 'whole' AND cell_value SIMILAR TO '[+-]?[0-9]+\.0+'
               OR kind = 'number' AND cell_value SIMILAR TO '[+-]?[0-9]+\.[0-9]+', NULL, 'type'),
            if(cell_value SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?'
               AND try_cast(cell_value AS DOUBLE) >= low
               AND try_cast(cell_value AS DOUBLE) < high, NULL, 'range')]
        END) AS rule_name
    FROM (
        SELECT batch_id, file_name, line_no, unnest(range(1, 16)) AS column_no,
               unnest(cells) AS cell_value
        FROM file_records
        WHERE status = 'ok'
    )
    JOIN source_columns USING (column_no)
)
WHERE rule_name IS NOT NULL
