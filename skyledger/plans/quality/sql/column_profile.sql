SELECT column_name, (SELECT count(*) FROM observations) - count(valid) AS missing_values,
       count(*) FILTER (NOT valid) AS invalid_values, count(*) FILTER (valid) AS valid_values,
       count(DISTINCT (number_value, text_value)) FILTER (valid) AS distinct_valid,
       min(number_value) FILTER (valid) AS min_value, max(number_value) FILTER (valid) AS max_value
FROM (
    SELECT lower(regexp_replace(column_name, '(.)([A-Z])', '\1_\2', 'g')) AS column_name
    FROM source_columns
)
LEFT JOIN feed_cells USING (column_name)
GROUP BY column_name
