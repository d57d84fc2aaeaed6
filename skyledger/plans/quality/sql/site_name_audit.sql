SELECT forecast_site_code, n.site_name AS raw_name, readable_name AS site_name,
       ends_with(n.site_name, format(' ({})', forecast_site_code)) AS suffix_ok, reports,
       count(DISTINCT forecast_site_code) OVER (PARTITION BY readable_name) AS codes_with_name
FROM site_names n
JOIN (
    SELECT good.forecast_site_code, good.site_name, count(DISTINCT report_id) AS reports
    FROM checked_reports
    GROUP BY ALL
) USING (forecast_site_code, site_name)
