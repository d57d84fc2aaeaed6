SELECT *
FROM daily_averages
QUALIFY daily_average_temperature = max(daily_average_temperature) OVER ()
