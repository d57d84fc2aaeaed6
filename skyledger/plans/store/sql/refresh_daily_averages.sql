WITH earlier AS (
    SELECT observation_date, region, site_name, nullif(count(screen_temperature), 0) AS n,
           sum(round(screen_temperature * 1e6)::BIGINT) AS total,
           sign(total) * ((2 * abs(total) + n * 10000) // (n * 20000)) / 100 AS old_average
    FROM (
        SELECT DISTINCT * EXCLUDE (report_id, received_at, supplied_country)
        FROM curated_reports
        WHERE received_at < TIMESTAMP '2024-04-01'
    )
    GROUP BY observation_date, region, site_name
)
SELECT a.observation_date, a.region, a.site_name,
       if(e.site_name IS NULL, 'inserted', 'updated') AS change_kind, old_average,
       daily_average_temperature AS new_average
FROM daily_averages a
LEFT JOIN earlier e ON e.observation_date = a.observation_date AND e.site_name = a.site_name
    AND e.region IS NOT DISTINCT FROM a.region
WHERE e.site_name IS NULL OR old_average IS DISTINCT FROM daily_average_temperature
