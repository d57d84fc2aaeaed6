-- Every row of the feed, with missing-value markers as null.
SELECT report_id, forecast_site_code, observation_time, observation_date, wind_direction,
       wind_speed, wind_gust, visibility, screen_temperature, pressure, significant_weather_code,
       site_name, latitude, longitude, region, country, received_at
FROM (
    SELECT report_id, received_at,
           CASE WHEN NOT isnan(COLUMNS('code|time|wind|visibility|temperature|pressure|tude'))
                THEN nullif(COLUMNS('code|time|wind|visibility|temperature|pressure|tude'), -99)
           END,
           CASE WHEN COLUMNS('date|name|region|country')
                     NOT IN ('', '-99', '-99.0', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
                THEN COLUMNS('date|name|region|country')
           END
    FROM observations
)
