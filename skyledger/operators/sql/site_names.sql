-- Each valid code and name of the feed, with the name cut and capitalised.
SELECT forecast_site_code, site_name,
       coalesce(list_aggregate(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
               left(site_name, if(forecast_site_code < 10000, -7, -8)), '[A-Za-z]+|[^A-Za-z]+')],
           'string_agg', ''), '') AS readable_name
FROM (SELECT DISTINCT good.forecast_site_code, good.site_name FROM checked_reports)
WHERE forecast_site_code IS NOT NULL AND site_name IS NOT NULL
