SELECT forecast_site_code, received_at AS last_heard_at,
       lead(received_at) OVER (PARTITION BY forecast_site_code ORDER BY received_at) AS resumed_at
FROM (
    SELECT DISTINCT forecast_site_code, received_at
    FROM observations
    WHERE forecast_site_code BETWEEN 1000 AND 99999
)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM observations))
    > received_at + INTERVAL 6 HOUR
