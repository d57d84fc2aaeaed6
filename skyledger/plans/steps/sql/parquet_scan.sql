SELECT observation_date, region, site_name, screen_temperature FROM curated_rows
