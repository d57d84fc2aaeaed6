WITH RECURSIVE reached (forecast_site_code, member) AS (
    SELECT forecast_site_code, forecast_site_code FROM positions
    UNION
    SELECT r.forecast_site_code, d.neighbour_code
    FROM reached r
    JOIN station_distances d ON d.forecast_site_code = r.member AND d.distance_m <= 1000
)
SELECT forecast_site_code, min(member) AS group_code, count(*) AS group_size
FROM reached
GROUP BY ALL
