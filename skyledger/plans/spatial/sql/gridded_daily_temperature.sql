WITH nodes AS (
    SELECT *, unnest(range(-720, 720)) / 4 AS grid_lon
    FROM (SELECT *, unnest(range(-359, 360)) / 4 AS grid_lat FROM positions)
    WHERE abs(grid_lat - latitude) < 0.5
), distances AS (
    SELECT forecast_site_code, grid_lat, grid_lon,
           round(12742000 * asin(least(1, list_distance(unit, [
               cos(radians(grid_lat)) * cos(radians(grid_lon)),
               cos(radians(grid_lat)) * sin(radians(grid_lon)), sin(radians(grid_lat))
           ]) / 2))) AS distance_m
    FROM nodes
)
SELECT grid_lat, grid_lon, obs_day, count(*) AS stations,
       weighted_avg(daily_mean, 1 / greatest(distance_m, 1000) ^ 2) AS temperature
FROM distances
JOIN daily_means USING (forecast_site_code)
WHERE distance_m <= 50000
GROUP BY grid_lat, grid_lon, obs_day
