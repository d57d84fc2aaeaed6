-- Each valid row of the feed with the 19 curated columns.
SELECT r.* REPLACE (c.country AS country),
       r.observation_date + to_hours(observation_time - hour(r.observation_date))
           AS observation_date_time,
       visibility_description, wind_compass, weather_type, r.country AS supplied_country
FROM (
    SELECT v.* REPLACE (
        n.readable_name AS site_name,
        if(v.forecast_site_code = 3204, 'Isle of Man', v.region) AS region)
    FROM valid_reports v
    JOIN site_names n USING (forecast_site_code, site_name)
) r
LEFT JOIN region_countries c ON c.region = r.region
LEFT JOIN visibility_bands ON visibility >= band_start AND visibility < band_end
JOIN compass_points p ON p.wind_direction = r.wind_direction
JOIN weather_types ON weather_code = coalesce(significant_weather_code, -1)
