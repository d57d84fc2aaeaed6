SELECT forecast_site_code,
       row_number() OVER (PARTITION BY forecast_site_code ORDER BY distance_m, neighbour_code)::INT
           AS neighbour_rank,
       neighbour_code, distance_m
FROM station_distances
WHERE distance_m <= 200000
QUALIFY neighbour_rank <= 5
