WITH warm AS (
    SELECT *, obs_day - row_number() OVER (PARTITION BY forecast_site_code ORDER BY obs_day)::INT
                  AS spell
    FROM daily_means d
    WHERE (SELECT 4 * count(*) FILTER (o.hundredths < d.hundredths) >= 3 * count(*)
           FROM daily_means o
           WHERE o.forecast_site_code = d.forecast_site_code)
)
SELECT forecast_site_code, min(obs_day) AS first_day, max(obs_day) AS last_day, count(*) AS days,
       first(obs_day ORDER BY hundredths DESC, obs_day) AS peak_day,
       max(hundredths) / 100 AS peak_mean
FROM warm
GROUP BY forecast_site_code, spell
HAVING count(*) >= 3
