SELECT max(daily_average_temperature) AS daily_average_temperature FROM daily_averages
