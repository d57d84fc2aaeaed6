SELECT *, [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
           sin(radians(lat))] AS unit
FROM places
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
