WITH named AS (
    SELECT *, [translate(trim(name, ' '),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               FOR name IN header] AS names
    FROM file_records
    WHERE status LIKE '%_columns' AND len(cells) <= len(header)
)
SELECT batch_id, file_name, line_no,
       cells[list_position(names, 'forecastsitecode')] AS forecast_site_code,
       cells[list_position(names, 'observationtime')] AS observation_time,
       cells[list_position(names, 'observationdate')] AS observation_date,
       cells[list_position(names, 'winddirection')] AS wind_direction,
       cells[list_position(names, 'windspeed')] AS wind_speed,
       cells[list_position(names, 'windgust')] AS wind_gust,
       cells[list_position(names, 'visibility')] AS visibility,
       cells[list_position(names, 'screentemperature')] AS screen_temperature,
       cells[list_position(names, 'pressure')] AS pressure,
       cells[list_position(names, 'significantweathercode')] AS significant_weather_code,
       cells[list_position(names, 'sitename')] AS site_name,
       cells[list_position(names, 'latitude')] AS latitude,
       cells[list_position(names, 'longitude')] AS longitude,
       cells[list_position(names, 'region')] AS region,
       cells[list_position(names, 'country')] AS country
FROM named
WHERE list_has_all(names, ['forecastsitecode', 'observationtime', 'observationdate'])
