WITH hottest AS (
    SELECT forecast_site_code, obs_day AS hottest_day, hundredths / 100 AS mean_temperature
    FROM daily_means
    QUALIFY row_number() OVER (
        PARTITION BY forecast_site_code ORDER BY hundredths DESC, obs_day) = 1
), matches AS (
    SELECT place_id, forecast_site_code,
           round(12742000 * asin(least(1, list_distance(p.unit, s.unit) / 2)))::BIGINT
               AS distance_m,
           hottest_day, mean_temperature
    FROM positions s
    JOIN hottest USING (forecast_site_code)
    JOIN located_places p ON lat BETWEEN latitude - 0.5 AND latitude + 0.5
    QUALIFY distance_m <= 50000
        AND row_number() OVER (PARTITION BY place_id ORDER BY distance_m, forecast_site_code) = 1
)
SELECT * FROM (SELECT place_id FROM places) LEFT JOIN matches USING (place_id)
