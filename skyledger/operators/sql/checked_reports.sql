-- Cleaned rows. `good` holds each value, typed, if it is valid.
SELECT *,
       concat_ws(',',
           if(good.forecast_site_code IS NULL, 'forecast_site_code', NULL),
           if(good.observation_time IS NULL, 'observation_time', NULL),
           if(good.observation_date IS NULL, 'observation_date', NULL),
           if(good.wind_direction IS NULL, 'wind_direction', NULL),
           if(good.wind_speed IS NULL AND wind_speed IS NOT NULL, 'wind_speed', NULL),
           if(good.wind_gust IS NULL AND wind_gust IS NOT NULL, 'wind_gust', NULL),
           if(good.visibility IS NULL AND visibility IS NOT NULL, 'visibility', NULL),
           if(good.screen_temperature IS NULL AND screen_temperature IS NOT NULL,
              'screen_temperature', NULL),
           if(good.pressure IS NULL AND pressure IS NOT NULL, 'pressure', NULL),
           if(good.significant_weather_code IS NULL AND significant_weather_code IS NOT NULL,
              'significant_weather_code', NULL),
           if(good.site_name IS NULL, 'site_name', NULL),
           if(good.latitude IS NULL, 'latitude', NULL),
           if(good.longitude IS NULL, 'longitude', NULL),
           if(good.region IS NULL AND region <> '', 'region', NULL),
           if(good.country IS NULL AND country <> '', 'country', NULL)
       ) AS failed_columns
FROM (
    SELECT *, {
        forecast_site_code: if(forecast_site_code BETWEEN 1000 AND 99999, forecast_site_code, NULL),
        observation_time: if(observation_time BETWEEN 0 AND 23, observation_time, NULL),
        observation_date: if(
            strftime(try_cast(observation_date AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
                = observation_date AND len(observation_date) = 19 AND observation_date > '0001',
            try_cast(observation_date AS TIMESTAMP), NULL),
        wind_direction: if(wind_direction BETWEEN 0 AND 16, wind_direction, NULL),
        wind_speed:
            if(wind_speed BETWEEN 0 AND 254 AND wind_speed % 1 = 0, wind_speed, NULL)::BIGINT,
        wind_gust: if(wind_gust BETWEEN 0 AND 254 AND wind_gust % 1 = 0, wind_gust, NULL)::BIGINT,
        visibility:
            if(visibility BETWEEN 0 AND 124999 AND visibility % 1 = 0, visibility, NULL)::BIGINT,
        screen_temperature:
            if(screen_temperature >= -50 AND screen_temperature < 50, screen_temperature, NULL),
        pressure: if(pressure BETWEEN 870 AND 1084 AND pressure % 1 = 0, pressure, NULL)::BIGINT,
        significant_weather_code: if(
            significant_weather_code BETWEEN 0 AND 30 AND significant_weather_code % 1 = 0,
            significant_weather_code, NULL)::BIGINT,
        site_name: if(site_name SIMILAR TO '[A-Za-z0-9 &,./()"''-]{1,50}', site_name, NULL),
        latitude: if(latitude >= -90 AND latitude < 90, latitude, NULL),
        longitude: if(longitude >= -180 AND longitude < 80, longitude, NULL),
        region: if(region SIMILAR TO '[A-Za-z0-9 &,./()"''-]{1,50}', region, NULL),
        country: if(country SIMILAR TO '[A-Za-z0-9 &,./()"''-]{1,50}', country, NULL)
    } AS good
    FROM cleaned_reports
)
