WITH excesses AS (
    SELECT own.forecast_site_code, own.obs_day,
           (2 * (own.hundredths - median(other.hundredths::DOUBLE)))::HUGEINT AS excess
    FROM daily_means own
    JOIN neighbours n ON n.forecast_site_code = own.forecast_site_code
    JOIN daily_means other
        ON other.forecast_site_code = n.neighbour_code AND other.obs_day = own.obs_day
    GROUP BY own.forecast_site_code, own.obs_day, own.hundredths
), splits AS (
    SELECT s.forecast_site_code, s.obs_day AS break_day,
           count(*) FILTER (e.obs_day < s.obs_day) AS n1,
           count(*) FILTER (e.obs_day >= s.obs_day) AS n2,
           n1 * sum(e.excess) FILTER (e.obs_day >= s.obs_day)
               - n2 * sum(e.excess) FILTER (e.obs_day < s.obs_day) AS contrast
    FROM excesses s
    JOIN excesses e USING (forecast_site_code)
    GROUP BY s.forecast_site_code, s.obs_day
    HAVING n1 >= 3 AND n2 >= 3 AND n1 + n2 >= 10
)
SELECT forecast_site_code, n1 + n2 AS days, break_day, contrast / (200 * n1 * n2) AS shift,
       abs(contrast) >= 200 * n1 * n2 AS suspect
FROM splits
QUALIFY row_number() OVER (
    PARTITION BY forecast_site_code
    ORDER BY contrast * contrast * 1000000000000 // (n1 * n2) DESC, break_day) = 1
