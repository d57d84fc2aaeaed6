SELECT forecast_site_code, latitude, longitude, place_id, distance_m, town, city, village, county,
       state_district, state, postcode
FROM station_points
LEFT JOIN nearest_places USING (latitude, longitude)
