SELECT rank() OVER (ORDER BY observation_date, observation_time, region NULLS LAST, site_name)
           AS sort_rank,
       observation_date, observation_time, region, site_name, forecast_site_code, screen_temperature
FROM curated_rows
