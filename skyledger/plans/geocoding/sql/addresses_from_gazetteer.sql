SELECT forecast_site_code, latitude, longitude, place_id, distance_m,
       concat(town, city, village) AS locality, coalesce(state_district, county, '') AS region,
       state AS country, postcode
FROM station_points
LEFT JOIN nearest_places USING (latitude, longitude)
