SELECT observation_date, region, site_name,
       sign(total) * ((2 * abs(total) + n * 10000) // (n * 20000)) / 100
           AS daily_average_temperature
FROM (
    SELECT observation_date, region, site_name, nullif(count(screen_temperature), 0) AS n,
           sum(round(screen_temperature * 1e6)::BIGINT) AS total
    FROM curated_rows
    GROUP BY ALL
)
