-- One row per cell of the 15 source columns that is present after cleaning.
SELECT column_name, value AS number_value, NULL AS text_value,
       NOT list_contains(string_split(failed_columns, ','), column_name) AS valid
FROM (
    SELECT failed_columns, COLUMNS('code|time|wind|visibility|temperature|pressure|tude')::DOUBLE
    FROM checked_reports
) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE failed_columns)))
UNION ALL
SELECT column_name, NULL, value, NOT list_contains(string_split(failed_columns, ','), column_name)
FROM (
    SELECT failed_columns, COLUMNS('date|name|region|country') FROM checked_reports
) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE failed_columns)))
WHERE value <> ''
