SELECT * REPLACE (nullif(site_name, '') AS site_name, nullif(region, '') AS region,
                  nullif(country, '') AS country)
FROM curated_rows
WHERE observation_date_time >= TIMESTAMP '2024-03-30'
  AND observation_date_time < TIMESTAMP '2024-04-02'
