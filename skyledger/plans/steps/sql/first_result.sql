SELECT *
FROM daily_averages
WHERE daily_average_temperature IS NOT NULL
ORDER BY daily_average_temperature DESC, observation_date, region NULLS LAST, site_name
LIMIT 1
