SELECT forecast_site_code, concat(town, city, village) AS locality,
       coalesce(state_district, county, '') AS region, state AS country, postcode
FROM station_points
JOIN reply_parts USING (forecast_site_code, latitude, longitude)
