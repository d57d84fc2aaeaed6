SELECT * FROM daily_averages
