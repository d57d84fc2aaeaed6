SELECT DISTINCT report_id, o.forecast_site_code, o.received_at, failed_columns,
       len(string_split(failed_columns, ','))::INT AS failures
FROM (SELECT DISTINCT report_id, failed_columns FROM checked_reports WHERE failed_columns <> '')
JOIN observations o USING (report_id)
