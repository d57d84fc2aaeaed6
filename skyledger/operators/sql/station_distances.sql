-- Every pair of stations within two degrees of latitude, by exhaustive comparison.
SELECT a.forecast_site_code, b.forecast_site_code AS neighbour_code,
       round(12742000 * asin(least(1, list_distance(a.unit, b.unit) / 2)))::BIGINT AS distance_m
FROM positions a
JOIN positions b ON b.latitude BETWEEN a.latitude - 2 AND a.latitude + 2
WHERE a.forecast_site_code <> b.forecast_site_code
