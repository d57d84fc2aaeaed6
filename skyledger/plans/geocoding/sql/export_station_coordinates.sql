SELECT * FROM station_points
