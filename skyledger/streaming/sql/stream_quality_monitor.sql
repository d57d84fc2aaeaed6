SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS rows_received,
       count(DISTINCT report_id) AS reports,
       count(DISTINCT report_id) FILTER (failed_columns <> '') AS invalid_reports,
       count(DISTINCT report_id) FILTER (screen_temperature IS NULL) AS no_temperature,
       invalid_reports >= 2 AND 50 * invalid_reports > reports AS alert
FROM checked_reports
GROUP BY arrival_hour
