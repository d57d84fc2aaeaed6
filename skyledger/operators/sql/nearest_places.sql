-- The nearest place within 10 km of each valid point of the feed, by exhaustive comparison.
SELECT latitude, longitude, p.* EXCLUDE (lat, lon, unit),
       round(12742000 * asin(least(1, list_distance(p.unit, [
           cos(radians(latitude)) * cos(radians(longitude)),
           cos(radians(latitude)) * sin(radians(longitude)), sin(radians(latitude))
       ]) / 2)))::BIGINT AS distance_m
FROM (SELECT DISTINCT good.latitude, good.longitude FROM checked_reports WHERE good.longitude < 80)
JOIN located_places p ON lat BETWEEN latitude - 0.1 AND latitude + 0.1
QUALIFY distance_m <= 10000
    AND row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_m, place_id) = 1
