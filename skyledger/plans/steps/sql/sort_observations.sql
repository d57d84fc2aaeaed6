SELECT * FROM curated_rows ORDER BY observation_date, observation_time, region NULLS LAST, site_name
