SELECT a.observation_date, a.region, a.site_name, avg(screen_temperature) AS unrounded,
       daily_average_temperature AS rounded
FROM daily_averages a
JOIN curated_rows r ON r.observation_date = a.observation_date AND r.site_name = a.site_name
    AND r.region IS NOT DISTINCT FROM a.region
GROUP BY ALL
