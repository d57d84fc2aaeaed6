SELECT * EXCLUDE (
    country, observation_date_time, visibility_description, wind_compass, weather_type)
FROM curated_rows
