WITH stations AS (
    SELECT forecast_site_code, region, supplied_country, country AS derived_country,
           coalesce(state_district, county) AS geocoded_region, state AS geocoded_country
    FROM curated_reports
    LEFT JOIN reply_parts USING (forecast_site_code, latitude, longitude)
    QUALIFY row_number() OVER (
        PARTITION BY forecast_site_code ORDER BY received_at DESC, report_id DESC) = 1
), folded AS (
    SELECT forecast_site_code,
           translate(CASE WHEN COLUMNS('region|country') <> '' THEN COLUMNS('region|country') END,
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM stations
)
SELECT s.*, f.supplied_country = f.geocoded_country AS supplied_agrees,
       f.derived_country = f.geocoded_country AS derived_agrees,
       f.region = f.geocoded_region AS region_agrees
FROM stations s
JOIN folded f USING (forecast_site_code)
