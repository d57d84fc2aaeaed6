SELECT column_name, count(failed) AS bad_cells, count(failed) = 0 AS passed
FROM (
    SELECT lower(regexp_replace(column_name, '(.)([A-Z])', '\1_\2', 'g')) AS column_name
    FROM source_columns
)
LEFT JOIN (SELECT unnest(string_split(failed_columns, ',')) AS failed FROM checked_reports)
    ON failed = column_name
GROUP BY ALL
