SELECT observation_date AS ObservationDate, region AS Region, site_name AS SiteName,
       daily_average_temperature AS DailyAverageTemperature
FROM daily_averages
QUALIFY daily_average_temperature = max(daily_average_temperature) OVER ()
