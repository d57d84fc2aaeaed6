-- The distinct curated rows of each file that has no fault of its own.
SELECT DISTINCT r.*, c.country,
       observation_date + to_hours(observation_time - hour(observation_date))
           AS observation_date_time,
       visibility_description, wind_compass, weather_type
FROM (
    SELECT batch_id, file_name, try_cast(cells[1] AS BIGINT) AS forecast_site_code,
           try_cast(cells[2] AS BIGINT) AS observation_time,
           try_cast(cells[3] AS TIMESTAMP) AS observation_date,
           try_cast(cells[4] AS BIGINT) AS wind_direction,
           try_cast(cells[5] AS BIGINT) AS wind_speed, try_cast(cells[6] AS BIGINT) AS wind_gust,
           try_cast(cells[7] AS BIGINT) AS visibility,
           try_cast(cells[8] AS DOUBLE) AS screen_temperature,
           try_cast(cells[9] AS BIGINT) AS pressure,
           try_cast(cells[10] AS BIGINT) AS significant_weather_code,
           coalesce(list_aggregate(
               [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
                   left(cells[11], if(forecast_site_code < 10000, -7, -8)),
                   '[A-Za-z]+|[^A-Za-z]+')],
               'string_agg', ''), '') AS site_name,
           try_cast(cells[12] AS DOUBLE) AS latitude, try_cast(cells[13] AS DOUBLE) AS longitude,
           if(forecast_site_code = 3204, 'Isle of Man', cells[14]) AS region
    FROM file_records
    ANTI JOIN failed_checks USING (batch_id, file_name)
    WHERE status = 'ok'
) r
LEFT JOIN region_countries c ON c.region = r.region
LEFT JOIN visibility_bands ON visibility >= band_start AND visibility < band_end
JOIN compass_points p ON p.wind_direction = r.wind_direction
JOIN weather_types ON weather_code = coalesce(significant_weather_code, -1)
