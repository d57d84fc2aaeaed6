SELECT batch_id, file_name, line_no, cells[1] AS forecast_site_code, cells[2] AS observation_time,
       cells[3] AS observation_date, cells[4] AS wind_direction, cells[5] AS wind_speed,
       cells[6] AS wind_gust, cells[7] AS visibility, cells[8] AS screen_temperature,
       cells[9] AS pressure, cells[10] AS significant_weather_code, cells[11] AS site_name,
       cells[12] AS latitude, cells[13] AS longitude, cells[14] AS region, cells[15] AS country
FROM file_records
WHERE status = 'ok'
