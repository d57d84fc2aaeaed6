WITH foggy AS (
    SELECT *, count(*) OVER (
                  PARTITION BY forecast_site_code ORDER BY hour_start
                  RANGE INTERVAL 2 HOURS PRECEDING) = 1 AS opens
    FROM station_hours
    WHERE visibility < 1000
), episodes AS (
    SELECT forecast_site_code, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
           count(*) AS foggy_hours, min(visibility) AS min_visibility
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY forecast_site_code ORDER BY hour_start)
                      AS episode
        FROM foggy
    )
    GROUP BY forecast_site_code, episode
    HAVING count(*) >= 3
)
SELECT e.*, c.hour_start AS cleared_at
FROM episodes e
ASOF LEFT JOIN (SELECT * FROM station_hours WHERE visibility >= 4000) c
    ON c.forecast_site_code = e.forecast_site_code AND e.last_hour < c.hour_start
