SELECT region, supplied_country, derived_country,
       CASE WHEN coalesce(supplied_country, derived_country) IS NULL THEN 'unknown'
            WHEN supplied_country IS NULL THEN 'filled'
            WHEN derived_country IS NULL THEN 'lost'
            WHEN upper(supplied_country) = upper(derived_country) THEN 'confirmed'
            ELSE 'corrected' END AS outcome,
       count(DISTINCT report_id) AS reports, count(DISTINCT forecast_site_code) AS stations
FROM (
    SELECT report_id, forecast_site_code, nullif(region, '') AS region,
           nullif(supplied_country, '') AS supplied_country, country AS derived_country
    FROM curated_reports
)
GROUP BY ALL
